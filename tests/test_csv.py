"""Tests for CSV parsing and writing. All malformed lines and invalid bytes are synthetic."""

import bz2
import gzip
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from lakedock import Feed, read_csv, write_csv
from lakedock.functions import csv_line
from lakedock.functions.text import as_published, matches_glob
from lakedock.sources.dialects import LOSSLESS_DIALECT, PUBLISHED_DIALECT
from lakedock.sources.feeds import scan_feed_rows
from lakedock.sources.files import inspect_files, list_files, list_files_recursive
from lakedock.sources.lines import read_numbered_lines
from lakedock.sources.readers import read_written_csv
from tests.support import (
    CONTROL_AND_SPACE_CHARS,
    bag,
    create_df,
    published,
    write_file,
    session_settings,
)

EXPECTED_FIELDS_BY_LINE = {
    "1,plain,a.jpg": ("1", "plain", "a.jpg"),
    "2,empty,": ("2", "empty", None),
    '3,quoted,""': ("3", "quoted", None),
    "4,space, ": ("4", "space", " "),
    "5,word,NULL": ("5", "word", "NULL"),
    "6,short": ("6", "short", None),
    "7,long,b.jpg,extra,more": ("7", "long", "b.jpg"),
    '8,"a,b",c.jpg': ("8", "a,b", "c.jpg"),
    "9, pad , d.jpg ": ("9", " pad ", " d.jpg "),
    "010,zero,e.jpg": ("010", "zero", "e.jpg"),
    '11,"a\\"b",f.jpg': ("11", 'a"b', "f.jpg"),
    '12,"a""b",g.jpg': ("12", '"a""b"', "g.jpg"),
    '13,"a"",b",': ("13", 'a"', 'b"'),
    '14,"open,h.jpg': ("14", "open,h.jpg", None),
    "id,name,image": ("id", "name", "image"),
    ",,": (None, None, None),
}
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "256",
    "spark.sql.files.openCostInBytes": "1",
}


def random_texts(alphabet, count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(count)]


def test_read_csv_parses_lines_permissively(spark, tmp_path):
    path = write_file(
        tmp_path,
        "a[1].csv",
        "id,name,image\n" + "\n\n \t\n".join(EXPECTED_FIELDS_BY_LINE),
    )
    df = read_csv(spark, str(path))
    assert df.dtypes == [("id", "string"), ("name", "string"), ("image", "string")]
    assert bag(df) == Counter(EXPECTED_FIELDS_BY_LINE.values())


def test_read_csv_handles_bom_line_endings_and_invalid_utf8(spark, tmp_path):
    path = write_file(
        tmp_path, "a.csv", b'\xef\xbb\xbfid,image\r\n1,caf\xe9\r2,"two\nlines"\r\n'
    )
    df = read_csv(spark, str(path))
    assert df.columns == ["id", "image"]
    assert bag(df) == Counter([("1", "caf\ufffd"), ("2", "two"), ('lines"', None)])


def test_lazy_scan_truncates_very_wide_rows(spark, tmp_path):
    path = write_file(
        tmp_path, "a.csv", f"id,image\n1,a.jpg{',x' * 21_000}\n2,{',' * 20_479}\n"
    )
    assert bag(read_csv(spark, str(path))) == {("1", "a.jpg"): 1, ("2", None): 1}


def test_multi_file_scan_matches_single_file_reader_for_any_file_name(spark, tmp_path):
    """Results match even when a file spans many splits or blocks and another file has more columns."""
    lines = [
        *EXPECTED_FIELDS_BY_LINE,
        f'15,"a{chr(0xFFFF)},b",{chr(0xFFFF)}',
        *random_texts('ab,,""\\ #\r\x00é', 3000, seed=1),
    ]
    content = "\n".join(["id,name,image", *lines]).encode() + b"\r\ncaf\xe9"
    data_by_name = {
        **dict.fromkeys(
            [
                "a.csv",
                "_a.csv",
                ".a.csv",
                "10:00.csv",
                "a.csv.gz",
                "a.ZST",
                "a._COPYING_",
            ],
            content,
        ),
        **dict.fromkeys(
            ["b.csv.gz", "b.csv", "b.bz2"],
            gzip.compress(content[:99]) + gzip.compress(content[99:]),
        ),
        "c.bz2": bz2.compress(content),
        "d.csv": pa.compress(content, "zstd", asbytes=True),
    }
    for name, data in data_by_name.items():
        write_file(tmp_path, f"shop/{name}", data)
    write_file(tmp_path, "at 10:00/e.csv", content)
    write_file(tmp_path, "shop/wide.csv", "a,b,c,d,image\n1,2,3,4,5\n")
    feed = Feed(columns=("id", "name", "image"), block_bytes=333)
    with session_settings(spark, SMALL_SPLITS_CONF):
        expected = bag(read_csv(spark, str(tmp_path / "shop/a.csv")))
        files_df = inspect_files(
            list_files(spark, str(tmp_path)), block_bytes=feed.block_bytes
        )
        scan = scan_feed_rows(
            files_df, feed, lambda df: bag(df.select("file_name", *feed.columns))
        )
    expected_counts = {
        (name, *row): count
        for name in [*data_by_name, "e.csv"]
        for row, count in expected.items()
    }
    assert (
        scan.result == {**expected_counts, ("wide.csv", None, None, "5"): 1}
        and not scan.n_damaged
    )


@pytest.mark.parametrize(
    ("dialect", "expected"),
    [(PUBLISHED_DIALECT, published), (LOSSLESS_DIALECT, lambda text: text or None)],
)
def test_csv_round_trip(spark, tmp_path, dialect, expected):
    texts = [
        None,
        "x" * 100_000,
        *random_texts('a,"\\ \n\r\t#\x00\ufeff \uffffé', 8998, seed=2),
    ]
    rows = [
        *zip(texts[0::3], texts[1::3], texts[2::3]),
        ("a", "b", "c"),
        (None, None, None),
    ]
    schema = "a string, b string, c string"
    assert write_csv(
        create_df(spark, rows, schema), str(tmp_path / "out"), dialect=dialect
    ) == len(rows)
    actual_df = read_written_csv(spark, str(tmp_path / "out"), schema, dialect)
    assert bag(actual_df) == Counter(tuple(map(expected, row)) for row in rows)


def test_as_published_matches_writer_normalization(spark):
    texts = [None, *random_texts("a é😀 " + CONTROL_AND_SPACE_CHARS[::8], 500, seed=3)]
    df = create_df(spark, [(text,) for text in texts], "text string")
    assert bag(df.select(as_published(col("text")))) == Counter(
        (published(text),) for text in texts
    )


def reference_parse_line(line):
    """Parse a line character by character and return its values and whether its quoting is valid."""
    values, quotes_valid, start = [], True, 0
    while start <= len(line):
        value, pos = None, start
        if line.startswith('"', start):
            value, pos = "", start + 1
            while pos < len(line) and line[pos] != '"':
                escaped = line[pos] == "\\" and line[pos + 1 : pos + 2] in ('"', "\\")
                value += line[pos + escaped]
                pos += 1 + escaped
            quotes_valid &= pos < len(line)
            pos = min(pos + 1, len(line))
        end = (line + ",").index(",", pos)
        if value is not None and end > pos:
            value, quotes_valid = None, False
        values.append(line[start:end] if value is None else value)
        start = end + 1
    return values, quotes_valid


def test_fields_and_malformed_reason_match_reference_parser(spark):
    lines = [
        "a,b,b",
        'a,"b","b"',
        '"' + "\\\\x" * 50_000 + '",b,c',
        *random_texts('ab,,""\\ ', 4000, seed=4),
    ]
    header = ["a", "b", "b"]
    line = col("line")
    df = create_df(spark, [(text,) for text in lines], "line string")
    for text, fields, reason in df.select(
        line, csv_line.parse_fields(line), csv_line.malformed_reason(line, header)
    ).collect():
        values, quotes_valid = reference_parse_line(text)
        error_flags = {
            "bad_quote": not quotes_valid,
            "too_few_fields": len(values) < 3,
            "too_many_fields": len(values) > 3,
            "repeated_header": values == header,
        }
        assert (fields, reason) == (
            values,
            next((name for name, is_set in error_flags.items() if is_set), None),
        ), text


def test_matches_glob_filters_file_names(spark):
    names = [
        "a_1.csv",
        "a_.csv",
        "a_\n.csv",
        "ab1.csv",
        "A_1.csv",
        "a_1.csv.tmp",
        "100%.csv",
        "100x.csv",
    ]
    files_df = create_df(spark, [(name,) for name in names], "name string")

    def get_matching_names(pattern):
        return {
            row.name
            for row in files_df.filter(matches_glob(col("name"), pattern)).collect()
        }

    assert get_matching_names("a_*.csv") == {"a_1.csv", "a_.csv", "a_\n.csv"}
    assert get_matching_names("a?1.csv") == {"a_1.csv", "ab1.csv"}
    assert get_matching_names("100%.csv") == {"100%.csv"}


@pytest.mark.parametrize("block_bytes", [7, 500, 10**6])
def test_numbers_lines_across_blocks_for_any_file_name(spark, tmp_path, block_bytes):
    lines_by_file = {
        "a b%.log": [f"liné {i}\r" * (i % 3) for i in range(400)],
        "deep/b.log": ["only"],
        "_hidden:1.gz": ["\ufeffmarked", "", ""],
        "empty": [],
    }
    for name, lines in lines_by_file.items():
        write_file(tmp_path, name, "".join(f"{line}\n" for line in lines))
    write_file(tmp_path, "unended", "last")
    expected = Counter(
        (f"file:{tmp_path / name}", line_no, line)
        for name, lines in {**lines_by_file, "unended": ["last"]}.items()
        for line_no, line in enumerate(lines, 1)
    )
    assert (
        bag(
            read_numbered_lines(list_files_recursive(spark, str(tmp_path)), block_bytes)
        )
        == expected
    )
