import csv
import random
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from riskloom import cli
from riskloom.plans.credit import cleaning
from riskloom.sources import csv_records
from riskloom.sources.customer_csv import read_csv, read_customers
from riskloom.sources.tables import CUSTOMER_HEADERS
from tests.frames import collect_sorted_rows

# Synthetic remarks, each covering a CSV parsing edge case.
REMARKS = [
    " padded ",
    " ",
    '"quoted", and a comma',
    '""',
    '"',
    "line\nbreak",
    "carriage\rreturn",
    "both\r\nendings\n",
    'back\\slash\\"\\',
    "\ttab",
    "#hash",
    "007",
    "null",
    "\x00",
    "\ufeff€𠀀é",
]


def write_file(path: Path, customers: list[dict], line_end: str = "\n") -> str:
    """Write a GB18030-encoded CSV file without Spark. Unspecified codes default to 2."""
    records = [dict.fromkeys(CUSTOMER_HEADERS, 2) | customer for customer in customers]
    with path.open("w", encoding="gb18030", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(CUSTOMER_HEADERS.get(name, name) for name in records[0])
        writer.writerows(record.values() for record in records)
    return str(path)


def read_output(folder: Path) -> list[dict]:
    records = []
    for path in folder.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return sorted(records, key=lambda record: int(record["row_id"]))


def test_cleaning_preserves_arbitrary_text(spark, tmp_path):
    customers = [
        {"remark": remark, "row_id": n} for n, remark in enumerate([*REMARKS, ""])
    ]
    source = write_file(tmp_path / "in.csv", customers)
    folder = cleaning.clean_file(spark, source, tmp_path / "out")
    records = read_output(Path(folder) / "rule_1")
    assert list(records[0]) == ["row_id", *CUSTOMER_HEADERS.values(), "remark"]
    assert [record["remark"] for record in records] == [*REMARKS, ""]
    cleaned_df = cleaning.read_cleaned(spark, tmp_path / "out").filter("rule_no = 2")
    assert collect_sorted_rows(cleaned_df, "row_id", "remark") == list(
        enumerate([*REMARKS, None])
    )


def test_rules_filter_independently_and_rerun_overwrites_output(spark, tmp_path):
    defaults = {"bad_debt": 1, "forced_stop": 1, "bounced_check": 1}
    customers = [
        {"row_id": 1, **defaults, "overdue": 1, "refused_account": 1},
        {"row_id": 2, **defaults},
        {"row_id": 3, "use_frequency": 5, "card_spend": 1},
        {"row_id": 4, "use_frequency": None, "card_spend": 1},
    ]
    output = str(tmp_path / "out")
    for name, records in (("old.csv", [{"row_id": 99}]), ("new.csv", customers)):
        source = write_file(tmp_path / name, records)
        assert cli.main(["clean-customers", "--input", source, "--output", output]) == 0
    expected = [
        (rule, row_id)
        for rule in (1, 2, 3)
        for row_id in (1, 2, 3, 4)
        if rule != row_id
    ]
    assert (
        collect_sorted_rows(cleaning.read_cleaned(spark, output), "rule_no", "row_id")
        == expected
    )


def test_assigns_sequential_row_ids_when_missing(spark, tmp_path):
    source = write_file(
        tmp_path / "in.csv", [{"housing": code} for code in (6, None, 4)], "\r\n"
    )
    customers = read_customers(spark, source)
    assert collect_sorted_rows(customers, "row_id", "housing") == [
        (0, 6),
        (1, None),
        (2, 4),
    ]
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"


def edge_case_remarks(count):
    """Generate synthetic remarks. In GB18030, the last two parts end in backslash and pipe bytes."""
    rng = random.Random(4)
    parts = [*REMARKS, "\n\n", '"\n"', ",", "\uffff", "long " * 60, "區", "乗", "億"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(count)]


@pytest.mark.parametrize(
    ("range_bytes", "line_end"), [(1 << 20, "\n"), (257, "\n"), (300, "\r\n")]
)
def test_row_index_follows_file_order_regardless_of_split_size(
    spark, configure, tmp_path, range_bytes, line_end
):
    configure("spark.sql.files.maxPartitionBytes", range_bytes)
    remarks = edge_case_remarks(90) + ["twice"] * 2
    files = {"B.csv": remarks[:1], "a b.csv": remarks[1:30], "a!.csv": remarks[30:]}
    for name, file_remarks in files.items():
        write_file(
            tmp_path / name, [{"remark": remark} for remark in file_remarks], line_end
        )
    header = (tmp_path / "B.csv").read_bytes().splitlines(keepends=True)[0]
    (tmp_path / "C.csv").write_bytes(header + line_end.encode() * 2)
    (tmp_path / "D.csv").touch()
    unterminated_file = tmp_path / "a b.csv"
    unterminated_file.write_bytes(
        unterminated_file.read_bytes().removesuffix(line_end.encode())
    )
    customers = read_customers(spark, str(tmp_path), index="row_index")
    assert collect_sorted_rows(customers, "row_index", "remark") == list(
        enumerate(remarks)
    )


def test_parallel_read_of_large_file_matches_single_task_read(
    spark, configure, tmp_path, monkeypatch
):
    customers = [
        {"row_id": 7 * n, "remark": text}
        for n, text in enumerate(edge_case_remarks(300))
    ]
    source = write_file(tmp_path / "in.csv", customers)
    serial_df = read_customers(spark, source)
    ranges = []
    scan = csv_records._prefix_scan
    configure("spark.sql.files.maxPartitionBytes", 2048)
    monkeypatch.setattr("riskloom.sources.customer_csv.WHOLE_FILE_BYTES", 2048)
    monkeypatch.setattr(
        csv_records, "_prefix_scan", lambda rows: ranges.extend(rows) or scan(rows)
    )
    parallel_df = read_customers(spark, source)
    assert parallel_df.dtypes == serial_df.dtypes and collect_sorted_rows(
        parallel_df
    ) == collect_sorted_rows(serial_df)
    assert len(ranges) > 10


# Each case deliberately corrupts an input file.
@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"one", b'"one', "never closed"),
        (b" inch", b'"', "stray quote"),
        (b"one", b"one,more", "MALFORMED"),
        (b"remark", b"note", "different headers"),
    ],
)
def test_row_numbering_rejects_malformed_csv(spark, tmp_path, old, new, complaint):
    customers = [{"remark": remark} for remark in ("27 inch", "one", "32 inch")]
    corrupted = (
        Path(write_file(tmp_path / "a.csv", customers)).read_bytes().replace(old, new)
    )
    (tmp_path / "b.csv").write_bytes(corrupted)
    with pytest.raises(Exception, match=complaint):
        read_customers(spark, str(tmp_path))


def test_profile_counts_null_and_invalid_codes(spark, tmp_path):
    customers = [{"housing": code, "overdue": None} for code in (0, None, 4, 4)]
    records = read_csv(
        spark, write_file(tmp_path / "in.csv", customers), infer_types=True
    )
    assert collect_sorted_rows(
        cleaning.profile_code_frequencies(records).filter("NOT code <=> 2")
    ) == [
        ("housing", "住家", None, 1),
        ("housing", "住家", 0, 1),
        ("housing", "住家", 4, 2),
        ("overdue", "逾期", None, 4),
    ]


def test_rejects_file_with_mismatched_encoding(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks the columns"):
        read_customers(spark, write_file(tmp_path / "in.csv", [{}]), "UTF-8")


def test_rejects_truncated_record(spark, tmp_path):
    source = Path(write_file(tmp_path / "in.csv", [{}, {}]))
    source.write_bytes(source.read_bytes()[:-9])
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        read_customers(spark, str(source))


def test_segment_customers_cli_writes_segment_sizes(spark, tmp_path, capsys):
    source = write_file(
        tmp_path / "in.csv", [{"occupation": code} for code in (1, 1, 2, 20)]
    )
    arguments = [
        "--input",
        source,
        "--output",
        str(tmp_path / "out"),
        "-k",
        "2",
        "--cleaned",
    ]
    assert cli.main(["segment-customers", *arguments]) == 0
    sizes = spark.read.parquet(f"{capsys.readouterr().out.strip()}/sizes")
    expected = [
        ("economic", 0, 4),
        ("history", 0, 4),
        ("income", 0, 3),
        ("income", 1, 1),
    ]
    assert collect_sorted_rows(sizes) == expected
