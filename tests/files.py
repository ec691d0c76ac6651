"""Helpers for locating sample data and writing test tables out as raw source files."""

import os
from pathlib import Path

import pytest


def sample_folder(scale="sf0.01"):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_files(root, contents):
    for name, content in contents.items():
        path = Path(root) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content or b"")
    return str(root)


def make_xml_file(root_tag, records):
    lines = [
        '<?xml version="1.0"?>',
        f'<{root_tag} lang="en">',
        *filter(None, records),
        f"</{root_tag}>\n",
    ]
    return "\n".join(lines).encode()


def write_archive(root, tables):
    return write_files(
        root, {file["path"]: file["content"] for file in tables.table("article_files")}
    )


def write_thesaurus(folder, tables):
    records = sorted(
        tables.table("descriptor_records"), key=lambda record: record["record_no"]
    )
    content = make_xml_file(
        "DescriptorRecordSet", [record["record_xml"] for record in records]
    )
    return write_files(folder, {"thesaurus.xml": content}) + "/thesaurus.xml"
