"""Reference implementations of the change feed and streaming jobs, computed over the full input in one batch."""

import hashlib
from collections import Counter
from functools import cached_property

from tests.brute_force import text
from tests.brute_force.articles import is_article, paragraphs
from tests.brute_force.findings import count_paths
from tests.brute_force.text import group_by_key


def precedence(version):
    return (
        version["modified_at"],
        version["update_id"] is not None,
        version["update_id"],
    )


class FeedJobs:
    @cached_property
    def valid_updates(self):
        deduplicated = {
            row["update_id"]: row for row in self.table("article_updates")
        }.values()
        return [
            row
            for row in deduplicated
            if row["change_type"] in ("put", "delete") and row["modified_at"]
        ]

    @cached_property
    def article_versions(self):
        return [
            row
            for row in self.valid_updates
            if row["change_type"] == "put" and is_article(row["path"])
        ]

    @cached_property
    def merged_files(self):
        mirrored = [
            {**row, "update_id": None, "change_type": "put"}
            for row in self.table("article_files")
        ]
        histories = group_by_key(
            (row["path"], row) for row in mirrored + self.valid_updates
        ).values()
        return [
            row
            for row in (max(history, key=precedence) for history in histories)
            if row["change_type"] == "put"
        ]

    @cached_property
    def merge_article_updates(self):
        def hash_content(content):
            return None if content is None else hashlib.sha256(content).hexdigest()

        return [
            (
                row["path"],
                row["journal"],
                row["modified_at"],
                row["update_id"],
                hash_content(row["content"]),
            )
            for row in self.merged_files
        ]

    def triples_of(self, file):
        return (
            text.triples(paragraphs(file["content"]), self.terms)
            if is_article(file["path"])
            else []
        )

    @cached_property
    def upsert_triples(self):
        return [
            (row["path"], *triple, row["update_id"])
            for row in self.merged_files
            for triple in self.triples_of(row)
        ]

    @cached_property
    def stream_triples(self):
        modified_at_by_path = {
            file["path"]: file["modified_at"] for file in self.articles
        }
        return [(*row[:5], modified_at_by_path[row[0]]) for row in self.find_triples]

    @cached_property
    def stream_daily_mentions(self):
        mentions = group_by_key(
            ((row["modified_at"].date(), kind, token), row["update_id"])
            for row in self.article_versions
            for paragraph in paragraphs(row["content"])
            for token in text.tokens(text.ascii_only(paragraph))
            for kind in self.terms.get(token, ())
        )
        return [
            (*key, len(set(update_ids)), len(update_ids))
            for key, update_ids in mentions.items()
        ]

    @cached_property
    def stream_triple_support(self):
        before = Counter(row[2:5] for row in self.find_triples)
        after = group_by_key((row[2:5], row) for row in self.upsert_triples)
        return [
            (*terms, before[terms], len(after[terms]), count_paths(after[terms]))
            for terms in {*before, *after}
        ]

    @cached_property
    def stream_new_triple_alerts(self):
        known_triples = {row[2:5] for row in self.find_triples}
        occurrences = group_by_key(
            (triple[1:], (row["received_at"], row["update_id"], row["path"], triple[0]))
            for row in self.article_versions
            for triple in self.triples_of(row)
        )
        return [
            (*terms, *min(rows))
            for terms, rows in occurrences.items()
            if terms not in known_triples
        ]

    @cached_property
    def stream_term_additions(self):
        requests = group_by_key(
            ((row["kind"], row["term"]), row["added_at"])
            for row in self.valid_additions
        )
        occurrences = group_by_key((row[4], row[:2]) for row in self.tokenize_sentences)
        return [
            (
                kind,
                term,
                len(timestamps),
                timestamps[0],
                len(set(occurrences[term])),
                count_paths(occurrences[term]),
            )
            for (kind, term), timestamps in requests.items()
            if kind not in self.terms.get(term, ())
        ]
