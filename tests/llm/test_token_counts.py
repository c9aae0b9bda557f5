"""Test document boundaries and token counts in flat token files, using synthetic token IDs."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit, substring_index

from rigbooks.llm.raw_files import list_files
from rigbooks.llm.token_counts import count_tokens
from tests.support import collect_tuples

END = 0x0102


def collect_token_counts(files_df, **options):
    counts_df = count_tokens(files_df, END, **options)
    return collect_tuples(
        counts_df.withColumn("path", substring_index("path", "/", -1))
    )


@pytest.mark.parametrize(
    "block_tokens, id_type", [(1, "<u2"), (7, ">u4"), (10**6, "<u2")]
)
def test_counts_are_independent_of_block_boundaries(
    spark, tmp_path, block_tokens, id_type
):
    rng, expected = random.Random(1), []
    for name in ("a b%20.bin", "c.bin"):
        token_ids = []
        for doc_index in range(30):
            length = rng.choice([0, 0, 1, 6, 7, 8, 50])
            expected.append((name, doc_index, len(token_ids), length, True))
            # A read misaligned by one byte would mistake these IDs for the end-of-document token.
            token_ids += [0x0201] * length + [END]
        np.array(token_ids, id_type).tofile(tmp_path / name)
    files_df = list_files(spark, str(tmp_path))
    assert (
        collect_token_counts(files_df, block_tokens=block_tokens, id_type=id_type)
        == expected
    )


def test_document_can_span_multiple_default_size_blocks(spark, tmp_path):
    np.insert(np.zeros(7_000_000, "<u2"), [5, 7_000_000], END).tofile(tmp_path / "long")
    assert collect_token_counts(list_files(spark, str(tmp_path))) == [
        ("long", 0, 0, 5, True),
        ("long", 1, 6, 6_999_995, True),
    ]


def test_handles_truncated_files_and_edge_case_listings(spark, tmp_path):
    (tmp_path / "cut").write_bytes(np.array([9, END, 9, 9], "<u2").tobytes() + b"\2")
    (tmp_path / "half an id").write_bytes(b"\2")
    (tmp_path / "empty").touch()
    listing = [(str(path), path.stat().st_size) for path in tmp_path.iterdir()]
    files_df = spark.createDataFrame(
        [*listing * 2, (None, 8), ("gone", None)], ["path", "length"]
    )
    files_df = files_df.withColumns(
        dict.fromkeys(["first", "size", "ends", "start"], lit("clash"))
    )
    assert collect_token_counts(files_df, block_tokens=2) == [
        ("cut", 0, 0, 1, True),
        ("cut", 1, 2, 2, False),
    ]


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert collect_token_counts(list_files(spark, str(tmp_path))) == []
