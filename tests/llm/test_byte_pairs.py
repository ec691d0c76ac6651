import hashlib
import random

import pytest
import tiktoken
from pyspark.sql.functions import col, lit

from litlode.llm import byte_pairs, jobs
from litlode.llm.byte_pairs import BytePairVocabulary
from litlode.llm.token_ids import to_id_array, pack_ids, get_tokenizer_path
from tests.files import sample_folder
from tests.llm.rows import make_edge_case_documents, make_documents, get_executed_plan

FRAGMENTS = [
    *"aaabeeht  \n\t'sl09.!é日🙂\u00a0\u0301\u088f\U00011de0",
    "the",
    "ing",
    "'ll",
    "----",
    "    ",
]
BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return BytePairVocabulary.read(get_tokenizer_path(jobs.BYTE_VOCABULARY))


def make_reference_encoder(vocabulary):
    ranks = {token.encode("latin-1"): rank for token, rank in vocabulary.ranks.items()}
    return tiktoken.Encoding(
        "", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def make_random_text(rng, max_fragments=40):
    return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))


def test_edge_case_and_random_texts_match_reference_and_round_trip(spark, vocabulary):
    rng = random.Random(1)
    reference_encode = make_reference_encoder(vocabulary)
    random_df = make_documents(spark, [make_random_text(rng) for _ in range(2000)])
    docs_df = make_edge_case_documents(spark, "ids", "decoded").unionByName(
        random_df, allowMissingColumns=True
    )
    result_df = byte_pairs.decode(byte_pairs.encode(docs_df, vocabulary), vocabulary)
    rows = result_df.withColumn("numbers", to_id_array("ids")).collect()
    assert (
        len(rows) == docs_df.count()
        and "odd.name" in result_df.columns
        and "Exchange" not in get_executed_plan(result_df)
    )
    for row in rows:
        assert row.numbers == reference_encode(row.text or "")
        assert row.decoded.decode() == (row.text or "")
    assert byte_pairs.encode(make_documents(spark, []), vocabulary).collect() == []


def test_encodes_tokens_with_multiple_or_no_splits(spark):
    multibyte_tokens = [b"bc", b"ab", b"aa", b"abc", b"aaa", b"cab", b"aaaa", b"cbac"]
    vocabulary = BytePairVocabulary.of(
        BYTES | {token: 256 + rank for rank, token in enumerate(multibyte_tokens)}
    )
    rng = random.Random(2)
    reference_encode = make_reference_encoder(vocabulary)
    texts = [
        "cbac",
        "cbaca",
        *("".join(rng.choices("aabc", k=rng.randint(1, 12))) for _ in range(1000)),
    ]
    rows = byte_pairs.encode(make_documents(spark, texts), vocabulary).collect()
    assert [row.ids for row in rows] == [
        pack_ids(reference_encode(text)) for text in texts
    ]


def test_rejects_invalid_vocabularies():
    with pytest.raises(ValueError, match="every byte"):
        BytePairVocabulary.of({b"a": 0})
    with pytest.raises(ValueError, match="ranks before"):
        BytePairVocabulary.of(BYTES | {b"abc": 256, b"ab": 257})


def test_incremental_edits_and_appends_match_full_encoding(spark, vocabulary):
    rng = random.Random(3)
    reference_encode = make_reference_encoder(vocabulary)
    cases = [
        (
            make_random_text(rng),
            *sorted(rng.choices(range(60), k=2)),
            make_random_text(rng, 3),
        )
        for _ in range(1500)
    ]
    expected_texts = [
        text[:start] + replacement + text[end:]
        for text, start, end, replacement in cases
    ]
    cases += [
        (None, 0, 5, "x"),
        ("we'l", None, None, "l"),
        ("abc", -4, 1, None),
        ("abc", 2, 1, "-"),
    ]
    expected_texts += ["x", "we'll", "bc", "ab-c"]
    cases_df = spark.createDataFrame(
        cases, "text string, start int, end int, new string"
    )
    editable_df = byte_pairs.encode_editable(cases_df, vocabulary)
    edited_df = byte_pairs.edit(
        editable_df, vocabulary, col("start"), col("end"), col("new")
    )
    appended_df = byte_pairs.append(
        edited_df.withColumn("edited_ids", col("ids")), vocabulary, col("new")
    )
    for row, text in zip(appended_df.collect(), expected_texts, strict=True):
        assert row.edited_ids == pack_ids(reference_encode(text))
        assert (row.text, row.ids) == (
            text + (row.new or ""),
            pack_ids(reference_encode(text + (row.new or ""))),
        )


def test_append_reuses_stored_last_tokens(spark, vocabulary):
    # The stored last token for "a" is deliberately wrong, so it appears in the output only if it is not recomputed.
    last_tokens = [vocabulary.ranks[token] for token in ("z", " ", " b")]
    stored_df = spark.createDataFrame(
        [("a b", pack_ids(last_tokens))], "text string, last_tokens binary"
    )
    assert byte_pairs.append(stored_df, vocabulary, lit("e")).first().ids == pack_ids(
        make_reference_encoder(vocabulary)("z be")
    )


def test_invalid_ids_decode_to_null(spark):
    ids = [
        (None,),
        (b"\x01\x02",),
        (pack_ids([65, 999]),),
        (b"",),
        (pack_ids([65, 66]),),
    ]
    decoded_df = byte_pairs.decode(
        spark.createDataFrame(ids, "ids binary"), BytePairVocabulary.of(BYTES)
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        None,
        None,
        None,
        b"",
        b"AB",
    ]


def test_round_trip_job(spark, vocabulary):
    reference_encode = make_reference_encoder(vocabulary)
    texts = dict(
        jobs.read_table(spark, sample_folder(), "documents")
        .select("doc_id", "text")
        .collect()
    )
    for row in jobs.byte_pair_round_trip(spark, sample_folder()).collect():
        ids = reference_encode(text := texts.pop(row.doc_id))
        assert row[1:] == (
            len(ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (pack_ids(ids), text.encode())
            ),
        )
    assert not texts
