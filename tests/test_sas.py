"""Tests for the SAS reader, using a transport (XPORT) file built by hand from the published record layout."""

import struct

from crosswave.sources.sas import read_sas

# IBM hexadecimal floating-point encodings, plus the SAS missing value.
NUMBER_ENCODINGS = {1.0: "4110", -118.625: "c276a0", 0.0: "00", None: "2e"}
TEXT_CASES = {" lead": " lead", "Ünï  ": "Ünï", "": None}


def build_transport_file(records: list[tuple]) -> bytes:
    def build_header(header_type: str, digits: str = "") -> bytes:
        return f"HEADER RECORD*******{header_type:8}HEADER RECORD!!!!!!!{digits:0<30}".encode()

    def build_namestr(var_type: int, name: str) -> bytes:
        text_fields = (f"{name[:8].upper():8}{name:48}".encode(), b" " * 8)
        return struct.pack(
            ">hhhh56s8x8s4xl52x",
            var_type,
            0,
            8,
            var_type,
            *text_fields,
            8 * (var_type - 1),
        )

    timestamp = b"01JAN24:00:00:00"
    sections = [
        *(
            build_header("LIBRARY"),
            b"SAS     SAS     SASLIB  9.4     Linux".ljust(64) + timestamp,
            timestamp,
        ),
        *(
            build_header("MEMBER", "000000000000000001600000000140"),
            build_header("DSCRPTR"),
        ),
        *(b"SAS     ESCS    SASDATA 9.4     Linux".ljust(64) + timestamp, timestamp),
        *(
            build_header("NAMESTR", "0000000002"),
            build_namestr(1, "escs_trend") + build_namestr(2, "cnt"),
            build_header("OBS"),
        ),
        b"".join(
            bytes.fromhex(f"{NUMBER_ENCODINGS[number]:0<16}") + text.encode().ljust(8)
            for number, text in records
        ),
    ]
    return b"".join(section + b" " * (-len(section) % 80) for section in sections)


def test_transport_file_is_read_losslessly_by_multiple_tasks(
    spark, pretend_large, tmp_path
):
    records = [
        (number, text) for number in NUMBER_ENCODINGS for text in TEXT_CASES
    ] * 101
    (tmp_path / "status 2003.xpt").write_bytes(build_transport_file(records))
    pretend_large(task_rows=100)
    df = read_sas(spark, str(tmp_path), "escs_trend double, cnt string").selectExpr(
        "*", "spark_partition_id()"
    )
    actual = df.collect()
    expected = [
        (number, TEXT_CASES[text], "status 2003.xpt") for number, text in records
    ]
    assert sorted((row[:3] for row in actual), key=str) == sorted(expected, key=str)
    assert len({row[3] for row in actual}) > 1
