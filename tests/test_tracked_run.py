"""Tests for incrementally refreshing a mining run after its source files change."""

import hashlib
import os
from collections import Counter
from pathlib import Path

import pytest

from litlode.plans import mining, tracked_run
from litlode.plans.tracked_run import TrackedRun
from litlode.sources.archive import FolderArchive
from litlode.storage.workspace import Workspace
from tests.brute_force import text
from tests.brute_force.articles import is_article, paragraphs
from tests.compare import assert_same_rows, rows_of
from tests.files import write_archive, write_files
from tests.odd_tables import EXAMPLE_ARTICLE, make_article_xml


@pytest.fixture
def parsed(monkeypatch):
    """Record the file paths passed to the article parser."""
    paths = []
    original_parse = tracked_run.parse_articles

    def parse_spy(files_df):
        paths.extend(row.path for row in files_df.select("path").collect())
        return original_parse(files_df)

    monkeypatch.setattr(tracked_run, "parse_articles", parse_spy)
    return paths


def read_article_files(archive_dir):
    files = {
        str(path.relative_to(archive_dir)): path
        for path in Path(archive_dir).rglob("*")
        if path.is_file()
    }
    return {name: path.read_bytes() for name, path in files.items() if is_article(name)}


def expected_full_run(before, after, terms):
    rows = []
    for path in before | after:
        content_status = (
            "unchanged" if before.get(path) == after.get(path) else "changed"
        )
        status = (
            "added"
            if path not in before
            else "removed" if path not in after else content_status
        )
        texts = paragraphs(after.get(path))
        rows.append(
            (
                path,
                status,
                len(texts),
                [" ".join(map(str, triple)) for triple in text.triples(texts, terms)],
            )
        )
    return rows


def test_refresh_matches_full_run_and_reprocesses_only_changed_files(
    spark, odd, tmp_path, parsed
):
    archive_dir = Path(write_archive(tmp_path / "tree", odd))
    work_dir = tmp_path / "work"
    run = TrackedRun(Workspace(spark, str(work_dir)))

    def refresh_and_verify(before):
        parsed.clear()
        rows = mining.refresh_mining_run(
            spark,
            str(work_dir),
            str(archive_dir),
            f"{odd.data_dir}/descriptor_records.parquet",
        )
        assert_same_rows(
            rows, expected_full_run(before, read_article_files(archive_dir), odd.terms)
        )
        return read_article_files(archive_dir), dict(
            run.manifest().select("path", "part").collect()
        )

    first_snapshot, old_parts = refresh_and_verify({})
    assert sorted(parsed) == sorted(first_snapshot)

    original_stat = (archive_dir / "top.nxml").stat()
    same_size_xml = EXAMPLE_ARTICLE.replace(b"aspirin", b"insulin")
    write_files(
        archive_dir,
        {
            "top.nxml": same_size_xml,
            "new/a.nxml": make_article_xml("zn renin gout"),
            "new/cut.nxml": b"<cut",
        },
    )
    os.utime(
        archive_dir / "top.nxml",
        ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
    )
    (archive_dir / "j0/_a.nxml").unlink()
    (archive_dir / min(first_snapshot)).touch()
    second_snapshot, new_parts = refresh_and_verify(first_snapshot)
    assert sorted(parsed) == ["new/a.nxml", "new/cut.nxml", "top.nxml"]
    assert set(old_parts.values()) - set(new_parts.values()) == {
        old_parts["top.nxml"],
        old_parts["j0/_a.nxml"],
    }
    assert set(old_parts.values()) & set(new_parts.values())
    assert run.articles().quarantined.count() == len(odd.article_failures) + 1

    mtimes_before = {path: path.stat().st_mtime_ns for path in work_dir.rglob("*")}
    refresh_and_verify(second_snapshot)
    assert not parsed and mtimes_before == {
        path: path.stat().st_mtime_ns for path in work_dir.rglob("*")
    }


@pytest.mark.parametrize("trust_times", [False, True])
def test_new_file_is_read_once_for_hashing_and_parsing(
    spark, tmp_path, monkeypatch, trust_times
):
    run = TrackedRun(Workspace(spark))
    read_paths = []
    original_read = FolderArchive.read_listed

    def read_spy(archive, listing_df):
        read_paths.extend(row.path for row in listing_df.select("path").collect())
        return original_read(archive, listing_df)

    monkeypatch.setattr(FolderArchive, "read_listed", read_spy)
    # The truncated file is synthetic test data.
    files = {
        "a.nxml": make_article_xml("zn renin gout"),
        "cut.nxml": b"<cut",
        "empty.nxml": b"",
    }
    run.refresh(write_files(tmp_path, files), None, trust_times=trust_times)
    assert sorted(read_paths) == sorted(files)
    manifest_entries = {
        row.path: (row.size_bytes, bytes(row.digest))
        for row in run.manifest().collect()
    }
    assert manifest_entries == {
        path: (len(content), hashlib.sha256(content).digest())
        for path, content in files.items()
    }
    assert_same_rows(
        run.articles().accepted.select("path", "paragraphs"),
        [("a.nxml", ["zn renin gout"])],
    )


def test_thesaurus_change_rebuilds_triples_without_reparsing(
    spark, odd, tmp_path, parsed, nothing_is_small
):
    run = TrackedRun(Workspace(spark))
    archive_path = f"{odd.data_dir}/article_files.parquet"
    write_files(
        tmp_path,
        {
            "terms.json": b'{"chemicals": ["dose"], "proteins": ["albumin"], "diseases": ["fever"]}'
        },
    )
    run.refresh(archive_path, f"{tmp_path}/terms.json")
    parsed.clear()
    changes_df = run.refresh(archive_path, f"{odd.data_dir}/descriptor_records.parquet")
    assert not parsed and {row.status for row in changes_df.collect()} == {"unchanged"}
    assert_same_rows(run.triples(), odd.find_triples)


def test_interrupted_refresh_preserves_state_and_empty_archive_clears_it(
    spark, odd, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    run = TrackedRun(Workspace(spark))
    thesaurus_path = f"{odd.data_dir}/descriptor_records.parquet"
    run.refresh(
        write_files(tmp_path, {"a.nxml": make_article_xml("zn renin gout")}),
        thesaurus_path,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TrackedRun, "_rebuild_triples", raise_interrupted)
        run.refresh(
            write_files(tmp_path, {"a.nxml": make_article_xml("zn renin fever")}),
            thesaurus_path,
        )
    assert rows_of(run.articles().accepted.select("paragraphs")) == [
        (["zn renin gout"],)
    ]
    assert rows_of(run.refresh(str(tmp_path), thesaurus_path)) == [
        ("a.nxml", "changed")
    ]
    assert rows_of(run.articles().accepted.select("paragraphs")) == [
        (["zn renin fever"],)
    ]

    (tmp_path / "a.nxml").unlink()
    assert rows_of(run.refresh(str(tmp_path), thesaurus_path)) == [
        ("a.nxml", "removed")
    ]
    assert (
        run.triples().isEmpty()
        and run.manifest().isEmpty()
        and run.articles().accepted.isEmpty()
    )


def test_full_pipeline_tracks_archive_changes(spark, odd, tmp_path, parsed):
    table_paths = [
        f"{odd.data_dir}/{name}.parquet"
        for name in ("descriptor_records", "tag_lexicon", "word_vectors")
    ]
    workspace = Workspace(spark)
    archive_dir = write_archive(tmp_path, odd)

    def run_pipeline():
        parsed.clear()
        return rows_of(
            mining.mine_relationships(
                spark,
                workspace.folder,
                archive_dir,
                *table_paths,
                1.0,
                track_changes=True,
            )
        )

    write_files(archive_dir, {"top.nxml": b"<cut"})
    assert_same_rows(
        run_pipeline(),
        [row for row in odd.mine_with_stored_model if row[0] != "top.nxml"],
    )
    write_files(archive_dir, {"top.nxml": EXAMPLE_ARTICLE})
    assert_same_rows(run_pipeline(), odd.mine_with_stored_model)
    assert parsed == ["top.nxml"]
    report = workspace.latest("report")
    assert run_pipeline() and not parsed and workspace.latest("report") == report


def test_trust_times_skips_unmodified_files_and_detects_all_changes(
    spark, odd, tmp_path, monkeypatch
):
    run = TrackedRun(Workspace(spark))
    hashed_paths = []
    original_digest = tracked_run.digest_files

    def digest_spy(files_df):
        hashed_paths.extend(row.path for row in files_df.select("path").collect())
        return original_digest(files_df)

    def refresh():
        hashed_paths.clear()
        changes_df = run.refresh(str(tmp_path), None, trust_times=True)
        return sorted(hashed_paths), dict(
            changes_df.filter("status != 'unchanged'").collect()
        )

    monkeypatch.setattr(tracked_run, "digest_files", digest_spy)
    filenames = ["a.nxml", "b.nxml", "c.nxml", "d.nxml"]
    write_files(tmp_path, dict.fromkeys(filenames, make_article_xml("zn renin gout")))
    assert refresh() == (filenames, dict.fromkeys(filenames, "added"))
    # The files were modified too recently for their timestamps to be cached.
    monkeypatch.setattr(tracked_run, "SETTLING_SECONDS", 0)
    assert refresh() == (filenames, {})
    stages = [
        run.workspace.latest(name)
        for name in (tracked_run.MANIFEST, tracked_run.DIGESTS)
    ]
    assert refresh() == ([], {})
    assert stages == [
        run.workspace.latest(name)
        for name in (tracked_run.MANIFEST, tracked_run.DIGESTS)
    ]

    original_stat = (tmp_path / "a.nxml").stat()
    write_files(tmp_path, {"a.nxml": make_article_xml("zn renin acne"), "e.nxml": b""})
    os.utime(
        tmp_path / "a.nxml", ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
    )
    (tmp_path / "b.nxml").touch()
    (tmp_path / "c.nxml").unlink()
    assert refresh() == (
        ["a.nxml", "b.nxml", "e.nxml"],
        {"a.nxml": "changed", "c.nxml": "removed", "e.nxml": "added"},
    )
    stored_df = run.articles().accepted.selectExpr("path", "paragraphs[0]")
    assert_same_rows(
        stored_df,
        [
            ("a.nxml", "zn renin acne"),
            ("b.nxml", "zn renin gout"),
            ("d.nxml", "zn renin gout"),
        ],
    )


def expected_support_changes(before, after, terms):
    old_counts, new_counts = (
        Counter(
            (tuple(triple[1:]), path)
            for path in files
            for triple in text.triples(paragraphs(files[path]), terms)
        )
        for files in (before, after)
    )
    rows = []
    for key, paths in text.group_by_key(
        pair for pair in old_counts | new_counts if old_counts[pair] != new_counts[pair]
    ).items():
        gained_paths, lost_paths = (
            [path for path in paths if not counts[key, path]]
            for counts in (old_counts, new_counts)
        )
        net_change = sum(
            new_counts[key, path] - old_counts[key, path] for path in paths
        )
        rows.append(
            (
                *key,
                len(gained_paths),
                len(lost_paths),
                net_change,
                min(gained_paths, default=None),
            )
        )
    return rows


def test_refresh_reports_relationship_support_changes(spark, odd, tmp_path):
    work_dir = Workspace(spark).folder
    thesaurus_path = f"{odd.data_dir}/descriptor_records.parquet"

    def refresh_and_verify(before):
        expected = expected_support_changes(
            before, read_article_files(tmp_path), odd.terms
        )
        assert_same_rows(
            mining.refresh_relationship_changes(
                spark, work_dir, str(tmp_path), thesaurus_path
            ),
            expected,
        )
        return read_article_files(tmp_path), sorted(expected)

    gout, fever = "zn renin gout", "zn renin fever"
    write_files(
        tmp_path,
        {
            f"{name}.nxml": make_article_xml(gout)
            for name in ("moved", "doubled", "corrected", "gone", "same")
        },
    )
    first_snapshot, _ = refresh_and_verify({})
    changes = {
        "moved": ["New.", gout],
        "doubled": [gout, gout],
        "corrected": [fever],
        "added": [fever, fever],
    }
    write_files(
        tmp_path,
        {f"{name}.nxml": make_article_xml(*texts) for name, texts in changes.items()},
    )
    (tmp_path / "gone.nxml").unlink()
    second_snapshot, rows = refresh_and_verify(first_snapshot)
    assert rows == [
        ("zn", "renin", "fever", 2, 0, 3, "added.nxml"),
        ("zn", "renin", "gout", 0, 2, -1, None),
    ]
    assert refresh_and_verify(second_snapshot)[1] == []
