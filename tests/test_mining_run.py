"""End-to-end tests of the mining job from input files, including stage reuse on reruns in the same workspace."""

import json
from pathlib import Path

import pytest

from litlode import cli, session
from litlode.models.embeddings import fit_embeddings, load_or_fit_embeddings
from litlode.plans import mining
from litlode.plans.inputs import Inputs
from litlode.plans.stages import MiningRun, readable_paragraphs
from litlode.sources.vocabulary import read_vocabulary
from litlode.storage.workspace import Workspace
from tests.brute_force import ExpectedResults, text
from tests.compare import assert_same_rows, rows_of
from tests.files import write_archive, write_files, write_thesaurus
from tests.odd_tables import make_article_xml, write_tables
from tests.test_sentence_ends import make_training_texts

STAGES = ("manifest", "paragraphs", "vocabulary", "triples", "report")


def test_first_run_is_consistent_with_saved_model_and_vocabulary(spark, odd, tmp_path):
    archive = write_archive(tmp_path / "tree", odd)
    thesaurus = write_thesaurus(tmp_path, odd)
    workspace = Workspace(spark, str(tmp_path / "work"))
    triples = mining.mine_relationships(
        spark, workspace.folder, archive, thesaurus, fraction=1.0, keep="above"
    )

    model = rows_of(workspace.read("word_model").select("word", "vector"))
    expanded_vocab = ExpectedResults(
        write_tables(tmp_path, word_vectors=model)
    ).extended(lambda cosine: cosine >= 0.15)
    assert len(expanded_vocab) > len(odd.build_vocabulary)
    assert_same_rows(
        read_vocabulary(spark, workspace.latest("vocabulary")),
        [row[:3] for row in expanded_vocab],
    )
    expected = [
        (*key, *(term for term, _ in selected.values()))
        for key, selected in odd.winning(expanded_vocab).items()
    ]
    assert_same_rows([row[:5] for row in rows_of(triples)], expected)
    assert spark.read.text(workspace.latest("report")).filter(
        "contains(value, ' contains ')"
    ).count() == len(expected)
    assert load_or_fit_embeddings(workspace).reused
    assert load_or_fit_embeddings(workspace, workspace.latest("corpus")).reused


def test_rerun_rebuilds_only_stages_with_changed_inputs(spark, odd, tmp_path):
    tables = [
        f"{odd.data_dir}/{name}.parquet"
        for name in ("descriptor_records", "tag_lexicon", "word_vectors")
    ]
    archive = write_archive(tmp_path / "tree", odd)
    workspace = Workspace(spark, str(tmp_path / "work"))

    def run_and_get_built_stages(fraction):
        run = MiningRun(workspace, archive, *tables, fraction=fraction)
        sampled_paths = {path for path, _ in odd.sampled(fraction, 42)}
        assert_same_rows(
            run.finish(),
            [row for row in odd.mine_with_stored_model if row[0] in sampled_paths],
        )
        assert rows_of(workspace.read("article_counts")) == [
            (len(odd.articles), len(sampled_paths))
        ]
        return [name for name in STAGES if not getattr(run, name).reused]

    assert run_and_get_built_stages(0.6) == list(STAGES)
    assert run_and_get_built_stages(0.6) == []
    assert run_and_get_built_stages(0.3) == ["paragraphs", "triples", "report"]


def test_files_outside_the_sample_are_never_opened(spark, odd, tmp_path):
    archive = write_archive(tmp_path / "tree", odd)
    run = MiningRun(
        Workspace(spark), archive, write_thesaurus(tmp_path, odd), fraction=0.3
    )
    assert not run.manifest.reused
    sampled_paths = {path for path, _ in odd.sampled(0.3, 42)}
    # Replace unsampled files with directories so the job fails if it tries to open them.
    for path in set(odd.journal) - sampled_paths:
        Path(archive, path).unlink()
        Path(archive, path).mkdir()
    assert_same_rows(
        run.read_paragraphs(),
        [row for row in odd.ingest_articles if row[0] in sampled_paths],
    )


def test_training_raises_without_saved_model_or_corpus(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="neither a saved word model"):
        load_or_fit_embeddings(Workspace(spark), str(tmp_path / "absent"))


def test_cli_supports_json_vocabulary_and_matching_options(spark, tmp_path):
    terms = {
        "chemicals": ["Aspirin"],
        "proteins": ["Albumin"],
        "diseases": ["Heart Failure"],
    }
    files = {
        "tree/a.nxml": make_article_xml(
            "Aspirin binds albumin in heart failure.",
            "Aspirin vs. albumin. Heart failure",
        ),
        "terms.json": json.dumps(terms).encode(),
    }
    paths = [
        f"{write_files(tmp_path, files)}/{name}"
        for name in ("work", "tree", "terms.json")
    ]
    options = [
        "--fraction=1",
        "--ignore-case",
        "--phrases",
        "--abbreviations",
        "vs.",
        "in.",
    ]
    cli.main(["mine_relationships", *paths, *options, f"--output={tmp_path}/out"])
    triple, abbreviated = (
        spark.read.parquet(f"{tmp_path}/out").orderBy("para_idx").collect()
    )
    assert abbreviated.chemical_evidence == "Aspirin/NNP vs/NN ./SYM albumin/NN ./SYM"
    assert (triple.chemical, triple.protein, triple.disease) == (
        "aspirin",
        "albumin",
        "heart failure",
    )
    assert (
        triple.disease_evidence
        == "Aspirin/NNP binds/NN albumin/NN in/NN heart/NN failure/NN ./SYM"
    )


def test_run_with_learned_models_preserves_sentences_and_decimals_and_reuses_models(
    spark, odd, tmp_path
):
    sentence = "Lind et al. (1999) gave 2.5 or 1.20.3 units, so the dose lowers aspirin, albumin and fever by 2."
    files = {
        "a.nxml": make_article_xml(f"It was new. {sentence}"),
        "b.nxml": make_article_xml(*make_training_texts()),
        "cut.nxml": b"<cut",
    }
    tables = [
        f"{odd.data_dir}/{name}.parquet"
        for name in ("descriptor_records", "annotated_sentences")
    ]
    workspace = Workspace(spark, str(tmp_path / "work"))
    archive = write_files(tmp_path / "tree", files)
    rows = mining.mine_with_learned_models(
        spark, workspace.folder, archive, *tables, replicas=2
    ).collect()

    tokens = text.tokens(sentence, decimals=True)
    terms = zip(text.KINDS, ("aspirin", "albumin", "fever"))
    assert {"2.5", "1.20.3"} < set(tokens) and tokens[-2:] == ["2", "."]
    assert_same_rows(
        [row[:6] for row in rows], [("a.nxml", 0, *term, 1, tokens) for term in terms]
    )
    assert all(
        len(row.tags) == len(tokens) and row.tags[tokens.index("lowers")] == "VBZ"
        for row in rows
    )
    assert (
        "the/DT dose/NN lowers/VBZ"
        in workspace.read("triples").first().disease_evidence
    )
    assert (
        spark.read.text(workspace.latest("corpus"))
        .filter("contains(value, ' 2.5 or 1.20.3 ')")
        .count()
        == 1
    )

    paths_before_rerun = set((tmp_path / "work").rglob("*"))
    assert {"sentence_model", "word_model", "pos_tagger", "vocabulary", "report"} < {
        path.name for path in paths_before_rerun
    }
    mining.mine_with_learned_models(
        spark, workspace.folder, archive, *tables, replicas=2
    )
    assert set((tmp_path / "work").rglob("*")) == paths_before_rerun

    model_paths = {
        name: workspace.latest(name) for name in ("sentence_model", "word_model")
    }
    triples = mining.mine_relationships(
        spark, str(tmp_path / "other"), archive, tables[0], fraction=1.0, **model_paths
    )
    assert [
        tagged.rpartition("/")[0] for tagged in triples.first().disease_evidence.split()
    ] == text.tokens(sentence)


def test_rejects_mutually_exclusive_options(spark, tmp_path):
    for options in (
        {"abbreviations": ["al."], "learn_sentences": True},
        {"lexicon": "a", "tagger_sentences": "b"},
    ):
        with pytest.raises(ValueError, match="Choose one"):
            mining.mine_relationships(
                spark, str(tmp_path), "tree", "thesaurus.xml", **options
            )


@pytest.mark.parametrize(
    "job", ["mine_relationships", "train_word_vectors", "learn_phrase_synonyms"]
)
def test_skip_gram_jobs_use_requested_replica_count(
    spark, odd, tmp_path, monkeypatch, job
):
    def fake_fit(estimator, corpus):
        raise InterruptedError(f"{estimator.getNumPartitions()} replicas")

    monkeypatch.setattr("pyspark.ml.feature.Word2Vec.fit", fake_fit)
    tables = [
        f"{odd.data_dir}/{name}.parquet"
        for name in ("article_files", "descriptor_records")
    ]
    arguments = (
        [str(tmp_path), *tables, "--fraction=1"]
        if job == "mine_relationships"
        else [odd.data_dir]
    )
    with pytest.raises(InterruptedError, match="37 replicas"):
        cli.main([job, *arguments, "--replicas=37"])


@pytest.mark.parametrize(
    ("cores", "words", "replicas"),
    [(4, 900, 8), (12, 900, 12), (64, 200, 20), (64, 30, 8)],
)
def test_skip_gram_replica_count_scales_with_cores_and_corpus_size(
    spark, monkeypatch, cores, words, replicas
):
    def fake_fit(estimator, corpus):
        raise InterruptedError(f"{estimator.getNumPartitions()} replicas")

    monkeypatch.setattr("pyspark.ml.feature.Word2Vec.fit", fake_fit)
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", cores)
    isolated_spark = spark.newSession()
    isolated_spark.conf.set(session.REPLICA_WORDS.key, 10)
    with pytest.raises(InterruptedError, match=f"^{replicas} replicas"):
        fit_embeddings(
            isolated_spark.range(words, numPartitions=2).selectExpr(
                "array('usual', concat('rare', id)) AS words"
            )
        )


def test_skipped_articles_are_counted_once_across_multiple_actions(spark, odd):
    workspace = Workspace(spark)
    with readable_paragraphs(
        workspace, Inputs(spark, odd.data_dir).article_files()
    ) as paragraphs:
        assert paragraphs.count() == len(paragraphs.collect())
    assert rows_of(workspace.read("skipped_articles")) == [(len(odd.article_failures),)]
