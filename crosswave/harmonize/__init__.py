"""Transformations that harmonize the eight raw cycles so they can be compared.

Each step takes the unioned raw responses and adds harmonized columns without dropping rows. A module's
`INPUTS` lists the columns it requires from `crosswave.sources.deliveries`.
"""
