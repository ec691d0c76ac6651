import random
import re

import xxhash
from pyspark.sql.functions import col

from litlode.llm.paragraph_sketch import (
    WIDTH,
    compare_versions,
    fingerprint,
    subtract_fingerprints,
)
from tests.llm.rows import EDGE_CASE_TEXTS, get_executed_plan, prose

PAIRS_SCHEMA = "old string, new string"


def digests(text: str | None) -> set[int]:
    paragraphs = []
    for line in re.split("[\r\n]", text or ""):
        while line:
            terminator = re.search("[.!?]+", line[240:])
            length = 240 + terminator.end() if terminator else len(line)
            paragraphs.append(line[:length])
            line = line[length:]
    return {
        int.from_bytes(xxhash.xxh64_digest(paragraph.encode(), 42), signed=True)
        for paragraph in paragraphs
    }


def difference(old: str | None, new: str | None) -> tuple[list[int], list[int], float]:
    old_hashes = digests(old)
    new_hashes = digests(new)
    jaccard = (
        len(old_hashes & new_hashes) / len(old_hashes | new_hashes)
        if old_hashes or new_hashes
        else 1.0
    )
    return sorted(old_hashes - new_hashes), sorted(new_hashes - old_hashes), jaccard


def make_numbered_lines(numbers) -> str:
    return "\n".join(f"line {number}" for number in numbers)


def test_sketch_decoding_recovers_exact_paragraph_diff(spark):
    rng = random.Random(0)
    pairs = [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS]
    pairs += [
        tuple(make_numbered_lines(rng.choices(range(size), k=size)) for _ in "ab")
        for size in range(1, 200)
    ]
    pairs += [
        (make_numbered_lines(range(20_000)), make_numbered_lines(range(8_000, 30_000))),
        (prose(1, 900), prose(1, 900)[:-900]),
    ]
    pairs_df = spark.createDataFrame(pairs, PAIRS_SCHEMA).selectExpr(
        "*", "1 AS difference", "2 AS width", "3 AS cells"
    )
    diff_df = compare_versions(pairs_df, "old", "new")
    for (old, new), row in zip(pairs, diff_df.collect(), strict=True):
        actual = row.difference
        assert actual.complete and (
            actual.removed,
            actual.added,
            actual.likeness,
        ) == difference(old, new)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(diff_df))
    assert (
        compare_versions(
            spark.createDataFrame([], PAIRS_SCHEMA), "old", "new"
        ).collect()
        == []
    )


def test_sketch_width_scales_with_diff_size_not_document_size(spark):
    pairs = [
        (make_numbered_lines(range(5000)), make_numbered_lines(range(2, 5001))),
        (make_numbered_lines(range(150)), make_numbered_lines(range(150, 300))),
    ]
    diff_df = compare_versions(spark.createDataFrame(pairs, PAIRS_SCHEMA), "old", "new")
    assert [row.difference.width for row in diff_df.collect()] == [WIDTH, 16 * WIDTH]


def test_subtracts_stored_fingerprints_without_source_text(spark):
    pairs = [
        (make_numbered_lines(range(900)), make_numbered_lines(range(3, 902))),
        ("b\na\nb", "a\r\nb"),
        (None, ""),
    ]
    pairs_df = spark.createDataFrame(
        [*pairs, (make_numbered_lines(range(99)), "")], PAIRS_SCHEMA
    )
    fingerprints = pairs_df.select(
        fingerprint(col("old")), fingerprint(col("new"))
    ).collect()
    assert [old == new for old, new in fingerprints] == [False, True, True, False]
    fingerprints_df = spark.createDataFrame(
        [
            *fingerprints,
            (fingerprints[0][0], None),
            (fingerprints[0][0], "0:0:0 0:0:0 0:0:0"),
        ],
        PAIRS_SCHEMA,
    )
    results = [
        row[0]
        for row in fingerprints_df.select(
            subtract_fingerprints(col("old"), col("new"))
        ).collect()
    ]
    for pair, actual in zip(pairs, results):
        assert actual.complete and (
            actual.removed,
            actual.added,
            actual.likeness,
        ) == difference(*pair)
    assert (results[3].complete, results[3].likeness, results[4:]) == (
        False,
        None,
        [None, None],
    )
