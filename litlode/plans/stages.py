"""Persisted stages of a mining run. Each is built only if the workspace has no output for the same inputs."""

from __future__ import annotations

import contextlib
import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, desc, expr, lit

from litlode.functions.markup import ParseFailureCounter
from litlode.models import taggers
from litlode.models.count_vectors import CountVectorSettings
from litlode.models.embeddings import SkipGram, load_or_fit_embeddings
from litlode.models.sentence_ends import (
    SENTENCE_MODEL_SCHEMA,
    fit_sentence_model,
    split_learned_sentences,
)
from litlode.operators.articles import (
    extract_paragraphs,
    in_sample,
    paragraphs_and_failures,
    parse_articles,
)
from litlode.operators.corpus import build_corpus
from litlode.operators.matching import (
    drop_nested_mentions,
    build_phrase_lookup,
    match_phrases_in_tokens,
    term_mentions,
    build_term_lookup,
)
from litlode.operators.sequences import validate_annotations
from litlode.operators.suffix_index import INDEX_LAYOUT, write_suffix_index
from litlode.operators.synonyms import SynonymRule, expand_vocabulary
from litlode.operators.tagging import build_tag_dictionary
from litlode.operators.text import (
    split_sentences,
    strip_non_ascii,
    tokenize,
    tokenize_in_context,
)
from litlode.operators.triples import (
    attach_evidence,
    evidence_by_triple,
    find_triples,
    triple_report,
)
from litlode.operators.vocabulary import (
    classify_descriptors,
    renumber_terms,
    flag_nameless_descriptors,
)
from litlode.plans.tracked_run import MANIFEST, TrackedRun
from litlode.sources.archive import MANIFEST_SCHEMA, TableArchive, open_archive
from litlode.sources.corpus import write_corpus
from litlode.sources.tables import scan
from litlode.sources.thesaurus import read_descriptors
from litlode.sources.vocabulary import (
    is_vocabulary_json,
    read_vocabulary,
    write_vocabulary,
)
from litlode.storage.quarantine import read_quarantine_split, write_quarantine_split
from litlode.storage.workspace import (
    Stage,
    Workspace,
    get_input_version,
    report_quarantined,
)

PARAGRAPH_SCHEMA = "path string, para_idx int, text string, reason string, error string, content binary"
TRIPLE_SCHEMA = (
    "path string, para_idx int, chemical string, protein string, disease string,"
    " chemical_evidence string, protein_evidence string, disease_evidence string"
)
_MAX_LOGGED_ABBREVIATIONS = 30

log = logging.getLogger(__name__)


@contextlib.contextmanager
def readable_paragraphs(
    workspace: Workspace, files: DataFrame, *keep: str
) -> Iterator[DataFrame]:
    """Yield the files' paragraphs for one-time use without persisting them, then report the parse failure count.

    `keep` names additional columns to retain, either columns of `files` or `pub_year`.
    """
    failures = ParseFailureCounter(workspace.spark)
    articles = parse_articles(files, metadata="pub_year" in keep, failures=failures)
    yield extract_paragraphs(articles).select("path", *keep, "para_idx", "text")
    if failures.value:
        log.warning(
            "articles: skipped %d unreadable ones; the job article_failures lists them",
            failures.value,
        )
    workspace.save(
        "skipped_articles",
        workspace.spark.sql("SELECT bigint(?) AS unreadable", [failures.value]),
    )


def build_thesaurus_vocabulary(workspace: Workspace, thesaurus: str) -> Stage:
    """Save the thesaurus's three term lists as JSON, preserving case. A thesaurus already in JSON is used as is."""
    spark = workspace.spark
    if is_vocabulary_json(spark, thesaurus):
        return Stage(thesaurus, reused=True)

    def write(path: str) -> None:
        descriptors = workspace.sift(
            "descriptors", flag_nameless_descriptors(read_descriptors(spark, thesaurus))
        )
        write_vocabulary(
            renumber_terms(classify_descriptors(descriptors.accepted)), path
        )

    return workspace.stage("thesaurus", write, [get_input_version(spark, thesaurus)])


def build_extended_vocabulary(
    workspace: Workspace,
    base_vocabulary: Stage,
    word_model: str,
    rule: SynonymRule,
    terms: DataFrame | None = None,
) -> Stage:
    """Extend a saved vocabulary with word-vector synonyms and save it as JSON. Pass its `terms` if already loaded."""
    spark = workspace.spark

    def write(path: str) -> None:
        vectors = scan(spark, word_model, "word_vectors", spread=True)
        base_terms = (
            read_vocabulary(spark, base_vocabulary.path) if terms is None else terms
        )
        write_vocabulary(expand_vocabulary(base_terms, vectors, rule), path)

    versions = [
        get_input_version(spark, path) for path in (base_vocabulary.path, word_model)
    ]
    return workspace.stage("vocabulary", write, [*versions, rule])


def build_tagger_stage(workspace: Workspace, annotated_sentences: str) -> Stage:
    """Fit a part-of-speech tagger on the training fold of a table of hand-labelled sentences, and save its weights."""

    def train() -> DataFrame:
        annotations = scan(
            workspace.spark, annotated_sentences, "annotated_sentences", spread=True
        )
        valid = workspace.sift(
            "sentences_with_pos_tags", validate_annotations(annotations, "pos_tags")
        ).accepted
        return taggers.fit_tagger(valid.filter("fold = 'train'")).weights

    return workspace.snapshot(
        "pos_tagger", train, [get_input_version(workspace.spark, annotated_sentences)]
    )


def suffix_index(workspace: Workspace, archive: str) -> Stage:
    """Build a suffix index of all sentences in an archive's parseable articles, independent of any search term."""
    source = open_archive(workspace.spark, archive)

    def write(path: str) -> None:
        with readable_paragraphs(
            workspace, source.read_articles(source.list_articles(), lit(True))
        ) as paragraphs:
            write_suffix_index(split_sentences(strip_non_ascii(paragraphs)), path)

    return workspace.stage("suffix_index", write, [source.version(), INDEX_LAYOUT])


@dataclass(frozen=True)
class MatchRule:
    """Term matching options. By default, matching is case-sensitive and a term must equal a single token.

    With `phrases`, multi-word terms also match, and nested mentions of the same kind are dropped. With
    `decimals`, a number such as "2.5" is one token. Sentences are not split after `abbreviations`.
    """

    ignore_case: bool = False
    phrases: bool = False
    abbreviations: tuple[str, ...] = ()
    decimals: bool = False

    def mentions(self, paragraphs: DataFrame, vocabulary: DataFrame) -> DataFrame:
        return self.sentence_mentions(
            split_sentences(paragraphs, self.abbreviations), vocabulary
        )

    def sentence_mentions(
        self, sentences: DataFrame, vocabulary: DataFrame
    ) -> DataFrame:
        if self.phrases:
            tokens = tokenize_in_context(sentences, self.decimals)
            phrases = build_phrase_lookup(vocabulary, self.decimals)
            return drop_nested_mentions(
                match_phrases_in_tokens(tokens, phrases, self.ignore_case)
            )
        return term_mentions(
            tokenize(sentences, decimals=self.decimals),
            build_term_lookup(vocabulary),
            self.ignore_case,
        )


@dataclass
class MiningRun:
    """Pipeline from an archive and a thesaurus to triples with evidence. Accessing a stage builds its dependencies.

    If `word_model` (a table of saved vectors) is omitted, one is trained on the sample with the `embedding` settings.
    Sentences are split by rule, by a saved `sentence_model`, or with `learn_sentences` by a model fit on the sample.
    Evidence is tagged by a context-aware tagger trained on `tagger_sentences`, falling back to `lexicon` and then to
    token shape alone. If only one stage reads the text, disable `store_paragraphs` to avoid writing a copy of it.

    A directory tree is listed once and then assumed unchanged. With `track_changes`, each run instead compares it with
    the previous manifest, parses new and changed files, and rebuilds downstream stages if anything changed. Adding
    `trust_times` reads only the files whose size or modification time has changed.
    """

    workspace: Workspace
    archive: str
    thesaurus: str
    lexicon: str | None = None
    word_model: str | None = None
    fraction: float = 1.0
    seed: int = 42
    synonyms: SynonymRule = SynonymRule()
    matching: MatchRule = MatchRule()
    store_paragraphs: bool = True
    embedding: SkipGram | CountVectorSettings = SkipGram()
    sentence_model: str | None = None
    learn_sentences: bool = False
    tagger_sentences: str | None = None
    track_changes: bool = False
    trust_times: bool = False

    def __post_init__(self):
        if (
            sum(
                map(
                    bool,
                    (
                        self.matching.abbreviations,
                        self.sentence_model,
                        self.learn_sentences,
                    ),
                )
            )
            > 1
        ):
            raise ValueError(
                "Choose one of abbreviations, sentence_model and learn_sentences"
            )
        if self.lexicon and self.tagger_sentences:
            raise ValueError("Choose one of lexicon and tagger_sentences")
        if self.trust_times and not self.track_changes:
            raise ValueError("trust_times needs track_changes")
        self.spark = self.workspace.spark
        self._source = open_archive(self.spark, self.archive)

    @cached_property
    def manifest(self) -> Stage:
        return self.workspace.snapshot(
            "manifest", self._source.list_articles, [self._source.version()]
        )

    @cached_property
    def _listing(self) -> tuple[list, DataFrame]:
        """The sample's cache key and the manifest. Tables are cheap to list, so only directory manifests are saved."""
        if isinstance(self._source, TableArchive):
            version = self._source.version()
            manifest = self._source.list_articles()
        else:
            version = self.manifest.path
            manifest = self.spark.read.schema(MANIFEST_SCHEMA).parquet(
                self.manifest.path
            )
        return [version, float(self.fraction), self.seed], manifest

    @cached_property
    def paragraphs(self) -> Stage:
        """The sampled articles, parsed once for all downstream stages. Parse failures are quarantined."""
        if self.track_changes:
            prev_manifest = self.workspace.latest(MANIFEST)
            TrackedRun(self.workspace).refresh(
                self.archive, None, self.fraction, self.seed, self.trust_times
            )
            return Stage(
                latest_manifest := self.workspace.latest(MANIFEST),
                reused=latest_manifest == prev_manifest,
            )
        cache_key, manifest = self._listing

        def write(path: str) -> None:
            n_sampled = count_if(in_sample(self.fraction, self.seed)).alias("sampled")
            self.workspace.report(
                "article_counts", manifest.agg(count("*").alias("found"), n_sampled)
            )
            write_quarantine_split(paragraphs_and_failures(self._sampled_files()), path)
            report_quarantined(
                "articles",
                read_quarantine_split(self.spark, path, PARAGRAPH_SCHEMA).quarantined,
                path,
            )

        return self.workspace.stage("paragraphs", write, cache_key)

    @cached_property
    def corpus(self) -> Stage:
        def write(paragraphs: DataFrame, path: str) -> None:
            write_corpus(build_corpus(paragraphs, self.matching.decimals), path)

        return self._stage_of_text("corpus", write, [self.matching.decimals])

    @cached_property
    def sentence_ends(self) -> Stage | None:
        """The sentence boundary model, or None if the run does not use one."""

        def fit_and_write(paragraphs: DataFrame, path: str) -> None:
            fit_sentence_model(paragraphs).write.parquet(path)
            abbreviations = (
                self.spark.read.schema(SENTENCE_MODEL_SCHEMA)
                .parquet(path)
                .filter("role = 'abbreviation'")
            )
            saved = self.workspace.save(
                "learned_abbreviations", abbreviations.drop("role")
            )
            most_frequent = [
                row.word
                for row in saved.orderBy(desc("uses")).take(_MAX_LOGGED_ABBREVIATIONS)
            ]
            log.info(
                "learned_abbreviations: %d, led by %s", saved.count(), most_frequent
            )

        if self.sentence_model:
            return Stage(self.sentence_model, reused=True)
        return (
            self._stage_of_text("sentence_model", fit_and_write, [])
            if self.learn_sentences
            else None
        )

    @cached_property
    def tagger(self) -> Stage | None:
        return (
            build_tagger_stage(self.workspace, self.tagger_sentences)
            if self.tagger_sentences
            else None
        )

    @cached_property
    def vectors(self) -> Stage:
        if self.word_model:
            return Stage(self.word_model, reused=True)
        return load_or_fit_embeddings(self.workspace, self.corpus.path, self.embedding)

    @cached_property
    def vocabulary(self) -> Stage:
        base_vocabulary = build_thesaurus_vocabulary(self.workspace, self.thesaurus)
        return build_extended_vocabulary(
            self.workspace, base_vocabulary, self.vectors.path, self.synonyms
        )

    @cached_property
    def tagged_evidence(self) -> Stage:
        """Each triple's three evidence sentences, with their tokens and the tags predicted by the trained tagger."""

        def write(triples: DataFrame, path: str) -> None:
            tagger = taggers.load_tagger(
                scan(self.spark, self.tagger.path, "chain_weights")
            )
            taggers.tag_evidence(triples, tagger, self.matching.decimals).write.parquet(
                path
            )

        return self._stage_of_triples("tagged_evidence", write, self.tagger.path)

    @cached_property
    def triples(self) -> Stage:
        def build_from_tagged_evidence() -> DataFrame:
            tagged_expr = (
                "transform(tokens, (token, at) -> concat_ws('/', token, get(tags, at)))"
            )
            evidence = self.spark.read.parquet(self.tagged_evidence.path)
            return evidence_by_triple(
                evidence.withColumn("evidence", expr(f"concat_ws(' ', {tagged_expr})"))
            )

        def tag_and_write(triples: DataFrame, path: str) -> None:
            tags = (
                build_tag_dictionary(scan(self.spark, self.lexicon, "tag_lexicon"))
                if self.lexicon
                else None
            )
            evidence_by_triple(
                attach_evidence(triples, tags, decimals=self.matching.decimals)
            ).write.parquet(path)

        if self.tagger:
            return self.workspace.snapshot(
                "triples", build_from_tagged_evidence, [self.tagged_evidence.path]
            )
        return self._stage_of_triples("triples", tag_and_write, self.lexicon)

    @cached_property
    def report(self) -> Stage:
        def write(path: str) -> None:
            triple_report(self.read_triples()).select("report").write.text(path)

        return self.workspace.stage("report", write, [self.triples.path])

    def _sampled_files(self) -> DataFrame:
        return self._source.read_articles(
            self._listing[1], in_sample(self.fraction, self.seed)
        )

    def _stage_of_text(
        self, name: str, write: Callable[[DataFrame, str], None], inputs: list
    ) -> Stage:
        """Build a stage by calling `write` on the sample's paragraphs, read from storage or parsed on the fly."""
        if self.store_paragraphs or self.track_changes:
            inputs = [self.paragraphs.path, *inputs]
            return self.workspace.stage(
                name, lambda path: write(self.read_paragraphs(), path), inputs
            )

        def parse_and_write(path: str) -> None:
            with readable_paragraphs(
                self.workspace, self._sampled_files()
            ) as paragraphs:
                write(strip_non_ascii(paragraphs), path)

        return self.workspace.stage(name, parse_and_write, [*self._listing[0], *inputs])

    def _stage_of_triples(
        self, name: str, write: Callable[[DataFrame, str], None], tag_source: str | None
    ) -> Stage:
        """Build a stage by calling `write` on the triples and their evidence sentences.

        `tag_source` is the path of the tagger or lexicon that `write` uses. Its version is part of the cache key.
        """

        def mine_and_write(paragraphs: DataFrame, path: str) -> None:
            if self.sentence_ends:
                sentences = split_learned_sentences(
                    paragraphs, self.read_sentence_model()
                )
            else:
                sentences = split_sentences(paragraphs, self.matching.abbreviations)
            mentions = self.matching.sentence_mentions(
                sentences, read_vocabulary(self.spark, self.vocabulary.path)
            )
            write(find_triples(mentions, sentences=True), path)

        model_paths = (tag_source, self.sentence_ends and self.sentence_ends.path)
        versions = [
            path and get_input_version(self.spark, path) for path in model_paths
        ]
        return self._stage_of_text(
            name, mine_and_write, [self.vocabulary.path, *versions, self.matching]
        )

    def read_sentence_model(self) -> DataFrame:
        return self.spark.read.schema(SENTENCE_MODEL_SCHEMA).parquet(
            self.sentence_ends.path
        )

    def read_paragraphs(self) -> DataFrame:
        path = self.paragraphs.path
        if self.track_changes:
            paragraphs = extract_paragraphs(
                TrackedRun(self.workspace).articles().accepted
            )
        else:
            paragraphs = read_quarantine_split(
                self.spark, path, PARAGRAPH_SCHEMA
            ).accepted
        return strip_non_ascii(paragraphs.select("path", "para_idx", "text"))

    def read_triples(self) -> DataFrame:
        return self.spark.read.schema(TRIPLE_SCHEMA).parquet(self.triples.path)

    def finish(self) -> DataFrame:
        """Build all stages up to and including the report, and return the stored triples."""
        log.info("The report is in %s", self.report.path)
        return self.read_triples()
