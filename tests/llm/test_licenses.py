import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from litlode.llm import jobs
from litlode.llm.license_templates import Template, load_default_templates
from litlode.llm.licenses import align_in_band, scan_licenses, winnow
from tests.files import sample_folder
from tests.llm.rows import (
    make_edge_case_documents,
    make_documents,
    get_executed_plan,
    prose,
)

SAMPLE_STATEMENTS = {
    "All rights reserved": "All-Rights-Reserved",
    "Apache License, Version 2.0": "Apache-2.0",
    "GNU General Public License, version 3": "GPL-3.0",
    "the MIT License": "MIT",
    "under CC BY-NC 4.0": "CC-BY-NC-4.0",
}


def collect_licenses(spark, texts, **options):
    return [
        row.licenses
        for row in scan_licenses(
            make_documents(spark, texts).coalesce(1), **options
        ).collect()
    ]


def test_common_ten_character_substring_yields_common_fingerprint():
    def get_fingerprints(text):
        hashes, positions = winnow(pa.array([text]))
        return set(hashes[positions])

    for seed in range(100):
        substring = prose(seed, 9).encode()[:10]
        assert get_fingerprints(substring) & get_fingerprints(
            prose(-seed, seed % 5).encode() + substring + b"x" * seed
        )


def test_banded_alignment_score_matches_reference_dp():
    rng = np.random.default_rng(0)
    for _ in range(200):
        template = rng.integers(3, size=9)
        words = rng.integers(3, size=13)
        dp = np.zeros((10, 14), int)
        for row in range(9):
            for col in range(row, row + 5):
                diagonal = dp[row, col] + (2 if template[row] == words[col] else -1)
                dp[row + 1, col + 1] = max(
                    0, diagonal, dp[row, col + 1] - 1, dp[row + 1, col] - 1
                )
        assert align_in_band(template, words).score == dp.max()


def test_each_template_fully_matches_only_its_own_license(spark):
    templates = load_default_templates()
    prefixes = [prose(seed, seed * 7) + " 日本 " for seed in range(len(templates))]
    texts = [
        f"{prefix}{template.text.upper()}\n{prose(1, 20)}"
        for prefix, template in zip(prefixes, templates)
    ]
    for prefix, template, (match,) in zip(
        prefixes, templates, collect_licenses(spark, texts)
    ):
        assert (match.license, match.coverage, match.identity, match.start) == (
            template.license,
            1,
            1,
            len(prefix),
        )
        assert match.end == len(prefix) + len(template.text.rstrip("./>!]"))
    assert max(len(template.text) for template in templates) > 35_000


def test_modified_license_names_are_not_misidentified(spark):
    notice = next(
        text for name, text, _ in load_default_templates() if name == "GPL-3.0"
    )
    expected = {
        "Creative Commons Attribution-Non-Commercial 4.0": ["CC-BY-NC-4.0"],
        "Creative Commons Attribution-NoDerivs 3.0": ["CC-BY-ND-3.0"],
        "Creative Commons Attribution-NoResale 4.0": [],
        "GNU Lesser General Public License, version 2": ["LGPL-2.0"],
        "GNU Library General Public License, version 2": [],
        notice.replace("version 3", "version 1"): [],
        notice.replace("GNU", "GNU Library"): [],
        "License: CC BY 4.0": ["CC-BY-4.0"],
        "MIT License": ["MIT"],
        "Licensed GPLv3": ["GPL-3.0"],
    }
    assert [
        [match.license for match in matches]
        for matches in collect_licenses(spark, list(expected))
    ] == list(expected.values())


def test_scan_matches_brute_force_alignment(spark):
    def find_best_alignment(template, words):
        """Return the best local alignment as (score, matched word count, first word index, last word index)."""
        dp = {}
        for row, col in itertools.product(range(len(template)), range(len(words))):
            empty_cell, is_equal = (0, 0, col), template[row] == words[col]
            score, num_matched, first = (
                cell
                if (cell := dp.get((row - 1, col - 1), empty_cell))[0] > 0
                else empty_cell
            )
            gaps = (
                dp.get(prev, empty_cell) for prev in ((row - 1, col), (row, col - 1))
            )
            diagonal = score + 3 * is_equal - 1, num_matched + is_equal, first
            dp[row, col] = max(diagonal, *((gap[0] - 1, *gap[1:]) for gap in gaps))
        end = max(dp, key=dp.get)
        return *dp[end], end[1]

    rng, texts, expected = random.Random(0), [], []
    template_words = {
        f"made-up {seed}": re.findall(r"\w+", prose(seed, 60)) for seed in range(3)
    }
    for seed in range(30):
        original = template_words[f"made-up {seed % 3}"]
        edits = (
            rng.choices([[word], [], ["x"], [word, "x"]], [88, 4, 4, 4])
            for word in original
        )
        words = re.findall(r"\w+", prose(100 + seed, seed)) + [
            word for (edit,) in edits for word in edit
        ] * (seed < 25)
        texts.append(" ".join(words))
        expected.append([])
        for name, template in template_words.items():
            _, num_matched, first, last = find_best_alignment(template, words)
            if num_matched >= len(template) / 2:
                span = len(" ".join([*words[:first], ""])), len(
                    " ".join(words[: last + 1])
                )
                expected[-1].append(
                    (
                        name,
                        num_matched / len(template),
                        num_matched / (last + 1 - first),
                        num_matched,
                        *span,
                    )
                )
    assert sum(map(len, expected)) == 25
    templates = [
        Template(name, " ".join(words)) for name, words in template_words.items()
    ]
    assert collect_licenses(spark, texts, templates=templates) == expected


def test_overlapping_matches_are_resolved_across_template_shards(
    spark, nothing_is_small
):
    template_texts = {
        "part": "study use only",
        "whole": "for study use only",
        "notice": "keep this notice",
    }
    templates = [Template(*item) for item in template_texts.items()]
    (matches,) = collect_licenses(
        spark,
        ["Keep this notice: for study use only. Study use only."],
        templates=templates,
    )
    assert [match.license for match in matches] == ["notice", "whole", "part"]


def test_detects_edited_truncated_and_repeated_license_text(spark):
    # The license text is deliberately corrupted here.
    words = next(
        text for name, text, _ in load_default_templates() if name == "MIT"
    ).split()
    rng = random.Random(0)
    edited = " ".join(
        rng.choices([word, "", "other", f"{word} extra"], [85, 5, 5, 5])[0]
        for word in words
    )
    truncated, repeated = "\n# ".join(words[:110]), "All rights reserved. " * 50
    (edited_match,), (truncated_match,), repeated_matches = collect_licenses(
        spark, [edited, truncated, repeated]
    )
    assert edited_match.license == truncated_match.license == "MIT"
    assert (
        0.8 < edited_match.coverage < 1
        and truncated_match.coverage == pytest.approx(110 / len(words), abs=0.01)
    )
    assert [(match.start, match.end) for match in repeated_matches] == [
        (21 * i, 21 * i + 19) for i in range(50)
    ]


def test_near_misses_and_text_split_across_documents_do_not_match(spark):
    texts = [
        "All rights",
        "reserved.",
        "GNU General Public License, version 9",
        "a license to use the software",
    ]
    assert collect_licenses(spark, texts) == [[], [], [], []]


def test_custom_templates(spark):
    templates = [
        Template("first", "for study use only"),
        Template("tied", "For study use only!"),
    ]
    assert collect_licenses(spark, ["é for study use only"], templates=templates) == [
        [("first", 1.0, 1.0, 4, 2, 20)]
    ]
    with pytest.raises(ValueError, match="10 letters"):
        collect_licenses(spark, [], templates=[Template("short", "GPL")])


def test_scan_handles_edge_case_documents(spark):
    docs = make_edge_case_documents(spark, "licenses")
    result_df = scan_licenses(docs)
    assert [row.licenses for row in result_df.collect()] == [[]] * docs.count()
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and collect_licenses(spark, []) == []
        and collect_licenses(spark, [None]) == [[]]
    )


def test_job_finds_license_statements_in_sample_data(spark):
    texts = dict(
        jobs.read_table(spark, sample_folder(), "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = jobs.license_matches(spark, sample_folder()).collect()
    assert len(rows) == len(texts) and {row.license for row in rows} == {
        None,
        *SAMPLE_STATEMENTS.values(),
    }
    for row in rows:
        expected = {
            name
            for statement, name in SAMPLE_STATEMENTS.items()
            if statement in texts[row.doc_id]
        }
        assert {match.license for match in row.licenses} == expected
