"""Reference implementations of the archive, text and corpus jobs."""

import hashlib
import re
from collections import Counter
from functools import cached_property
from xml.etree import ElementTree

from tests.brute_force import text


def is_article(path):
    name = path.split("/")[-1]
    return name.endswith(".nxml") and not name.startswith(".")


def parse(source):
    try:
        return ElementTree.fromstring(source or "")
    except (ElementTree.ParseError, LookupError):
        return None


def inner_text(element):
    return None if element is None else "".join(element.itertext())


def paragraphs(content):
    root = parse(content)
    return (
        []
        if root is None
        else [inner_text(element) for element in root.findall(".//p")]
    )


class ArticleJobs:
    @cached_property
    def articles(self):
        return [
            file for file in self.table("article_files") if is_article(file["path"])
        ]

    @cached_property
    def journal(self):
        return {file["path"]: file["journal"] for file in self.articles}

    @cached_property
    def year(self):
        return {path: year for path, _, _, year, _ in self.article_metadata}

    @cached_property
    def list_articles(self):
        return [
            (file["path"], file["path"].rpartition("/")[0], len(file["content"] or b""))
            for file in self.articles
        ]

    def sampled(self, fraction, seed):
        def hash_path(path):
            return int(hashlib.md5(f"{seed}:{path}".encode()).hexdigest()[:8], 16)

        return [
            (path, journal)
            for path, journal in self.journal.items()
            if hash_path(path) < fraction * 2**32
        ]

    @cached_property
    def sample_articles(self):
        return self.sampled(0.01, 42)

    @cached_property
    def article_failures(self):
        rows = []
        for file in self.articles:
            content = file["content"]
            if parse(content) is None:
                reason = (
                    "missing"
                    if content is None
                    else "malformed" if content else "empty"
                )
                rows.append(
                    (
                        file["path"],
                        file["journal"],
                        reason,
                        None if content is None else len(content),
                    )
                )
        return rows

    @cached_property
    def article_metadata(self):
        rows = []
        for file in self.articles:
            root = parse(file["content"])
            if root is not None:
                title = (
                    inner_text(
                        root.find("./front/article-meta/title-group/article-title")
                    )
                    or ""
                )
                title = " ".join(filter(None, re.split("[ \t\r\n]", title))) or None
                years = [
                    inner_text(year)
                    for year in root.findall("./front/article-meta/pub-date/year")
                ]
                year = min(
                    (
                        int(y)
                        for y in years
                        if len(y) == 4 and y.isascii() and y.isdigit()
                    ),
                    default=None,
                )
                rows.append(
                    (
                        file["path"],
                        file["journal"],
                        title,
                        year,
                        len(root.findall(".//p")),
                    )
                )
        return rows

    @cached_property
    def strip_char_refs(self):
        rows = []
        for file in self.articles:
            if file["content"] is None:
                rows.append((file["path"], 0, None, None))
            else:
                cleaned, n_removed = re.subn(
                    rb"&#\d+;|&#[xX][\da-fA-F]+;", b"", file["content"]
                )
                rows.append(
                    (
                        file["path"],
                        n_removed,
                        len(cleaned),
                        hashlib.sha256(cleaned).hexdigest(),
                    )
                )
        return rows

    @cached_property
    def ingest_articles(self):
        return [
            (file["path"], para_idx, paragraph, text.ascii_only(paragraph))
            for file in self.articles
            for para_idx, paragraph in enumerate(paragraphs(file["content"]))
        ]

    @property
    def extract_paragraphs(self):
        return self.ingest_articles

    @cached_property
    def split_sentences(self):
        return [
            (path, para_idx, sent_idx, sentence)
            for path, para_idx, _, paragraph in self.ingest_articles
            for sent_idx, sentence in enumerate(text.sentences(paragraph))
        ]

    @cached_property
    def sentence_tokens(self):
        return {row[:3]: text.tokens(row[3]) for row in self.split_sentences}

    @cached_property
    def tokenize_sentences(self):
        return [
            (*key, *token)
            for key, tokens in self.sentence_tokens.items()
            for token in enumerate(tokens)
        ]

    @cached_property
    def lexicon(self):
        entries = text.group_by_key(
            (row["word"], (-(row["seen"] or 0), row["tag"]))
            for row in self.table("tag_lexicon")
        )
        return {word: min(candidates)[1] for word, candidates in entries.items()}

    def tag(self, token):
        for variant in (token, token.lower()):
            if variant in self.lexicon:
                return self.lexicon[variant], True
        if token.isdigit():
            return "CD", False
        if not any(char.isalnum() for char in token):
            return "SYM", False
        return "NNP" if token[0].isupper() else "NN", False

    @cached_property
    def tag_tokens(self):
        return [(*row, *self.tag(row[4])) for row in self.tokenize_sentences]

    @cached_property
    def build_corpus(self):
        words_by_paragraph = text.group_by_key(
            (row[:2], row[4]) for row in self.tokenize_sentences
        )
        return [(" ".join(words), len(words)) for words in words_by_paragraph.values()]

    @cached_property
    def corpus_word_counts(self):
        counts = Counter(
            word for line, _ in self.build_corpus for word in line.split(" ")
        )
        line_counts = Counter(
            word for line, _ in self.build_corpus for word in set(line.split(" "))
        )
        rows = []
        cumulative_count = 0
        total = counts.total()
        for rank, word in enumerate(
            sorted(counts, key=lambda word: (-counts[word], word)), 1
        ):
            cumulative_count += counts[word]
            rows.append(
                (
                    word,
                    counts[word],
                    line_counts[word],
                    rank,
                    counts[word] >= 5,
                    cumulative_count / total,
                )
            )
        return rows

    @cached_property
    def stage_counts(self):
        return [
            ("files", len(self.table("article_files"))),
            ("articles", len(self.articles)),
            ("folders", len({folder for _, folder, _ in self.list_articles})),
            ("sampled", len(self.sample_articles)),
            ("readable", len(self.article_metadata)),
            ("paragraphs", len(self.ingest_articles)),
            ("sentences", len(self.split_sentences)),
            ("triples", len(self.find_triples)),
        ]
