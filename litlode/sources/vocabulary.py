"""Vocabulary files: one JSON object with the string lists `chemicals`, `diseases` and `proteins`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    forall,
    from_json,
    get,
    isnull,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    schema_of_variant,
    sha2,
    when,
)

from litlode.functions.columns import prevent_inlining
from litlode.operators.vocabulary import (
    KINDS,
    classify_descriptors,
    renumber_terms,
    normalize_vocabulary,
)
from litlode.session import get_shuffle_partitions
from litlode.sources.thesaurus import read_descriptors
from litlode.storage import filesystem
from litlode.storage.scratch import checkpoint, get_shared_folder

# JSON key for each kind of term, in output order.
LIST_KEYS = {kind: f"{kind}s" for kind in sorted(KINDS)}
SAVED_FILE = "vocabulary.json"
_BRACKET_LINES = [
    *(
        ("], " if i else "{") + f'"{key}": ['
        for i, key in enumerate(LIST_KEYS.values())
    ),
    "]}",
]


def _lists_schema(element_type: str) -> str:
    return ", ".join(f"{key} array<{element_type}>" for key in LIST_KEYS.values())


def _explode_term_lists(term_lists: DataFrame, *id_cols: str) -> DataFrame:
    by_kind = term_lists.withColumnsRenamed(
        {key: kind for kind, key in LIST_KEYS.items()}
    )
    unpivoted = by_kind.unpivot(list(id_cols), list(LIST_KEYS), "kind", "terms")
    entries = unpivoted.select(
        *id_cols, "kind", posexplode("terms").alias("term_ord", "term")
    )
    return normalize_vocabulary(
        entries.withColumn("term_ord", col("term_ord").cast("bigint"))
    )


def write_vocabulary(vocabulary: DataFrame, path: str) -> None:
    """Write a vocabulary of any size, with consecutive ordinals, to `<path>/vocabulary.json` as one JSON object.

    Each term and each bracket line is a separate row. Rows are range-partitioned, sorted and written in parallel,
    then the part files are concatenated, so no list is ever collected in memory. `path` must not exist yet.
    """
    spark = vocabulary.sparkSession
    list_no = array_position(lit(list(LIST_KEYS)), col("kind"))
    if filesystem.exists(spark, path):
        raise FileExistsError(path)
    term_json = expr(
        "substr(to_json(array(term)), 2, length(to_json(array(term))) - 2)"
    )
    line = concat(when(col("term_ord") == 0, " ").otherwise(","), term_json)
    terms = vocabulary.select(
        (list_no - 1).alias("list_no"), line.alias("line"), "term_ord"
    )
    brackets = spark.range(1, numPartitions=1).select(
        posexplode(lit(_BRACKET_LINES)), lit(-1)
    )
    # Checkpoint first, because range partitioning makes an extra pass over the input to sample boundaries.
    lines = checkpoint(terms.union(brackets)).repartitionByRange(
        get_shuffle_partitions(spark), "list_no", "term_ord"
    )
    with filesystem.temporary_folder(spark, get_shared_folder(spark)) as temp_dir:
        lines.sortWithinPartitions("list_no", "term_ord").select("line").write.text(
            f"{temp_dir}/lines"
        )
        part_files = sorted(
            filesystem.glob(spark, f"{temp_dir}/lines/part-*"),
            key=lambda name: (len(name), name),
        )
        filesystem.concatenate(spark, part_files, f"{path}/{SAVED_FILE}")


def _read_saved_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read `write_vocabulary` output in parallel, deriving each term's kind and ordinal from its line number."""
    raw_lines = spark.read.text(f"{path}/{SAVED_FILE}").selectExpr(
        "_metadata.file_block_start AS block", "value"
    )
    lines = checkpoint(raw_lines.withColumn("id", monotonically_increasing_id()))
    is_bracket = col("value").isin(_BRACKET_LINES)
    block_stats = lines.groupBy("block").agg(
        F.min("id"), count("*"), collect_list(when(is_bracket, col("id")))
    )
    offsets, bracket_line_nos, lines_before = {}, [], 0
    for block, first_id, line_count, bracket_ids in sorted(block_stats.collect()):
        offsets[block] = lines_before - first_id
        bracket_line_nos += sorted(
            bracket_id + offsets[block] for bracket_id in bracket_ids
        )
        lines_before += line_count
    if len(bracket_line_nos) != len(_BRACKET_LINES):
        raise ValueError(
            f"{path} is not a saved vocabulary; name the file itself to read JSON in another layout"
        )

    line_no = (
        col("id")
        + map_from_arrays(lit(list(offsets)), lit(list(offsets.values())))[col("block")]
    )
    list_no = sum(
        (line_no > bracket_line_no).cast("int")
        for bracket_line_no in bracket_line_nos[1:-1]
    )
    entries = lines.filter(~is_bracket).select(
        lit(list(LIST_KEYS))[list_no].alias("kind"),
        (line_no - lit(bracket_line_nos)[list_no] - 1).alias("term_ord"),
        expr("from_json('[' || substr(value, 2) || ']', 'array<string>')[0] AS term"),
    )
    return normalize_vocabulary(entries)


def is_vocabulary_json(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a JSON file or a `write_vocabulary` output folder, rather than a thesaurus."""
    return str(path).endswith(".json") or (
        not str(path).endswith(".parquet") and filesystem.is_folder(spark, path)
    )


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON file, saved vocabulary or thesaurus as lowercase terms with consecutive ordinals."""
    if not is_vocabulary_json(spark, path):
        return normalize_vocabulary(
            renumber_terms(classify_descriptors(read_descriptors(spark, path)))
        )
    if filesystem.is_folder(spark, path):
        return _read_saved_vocabulary(spark, path)
    term_lists = spark.read.json(
        path, schema=_lists_schema("string"), multiLine=True, mode="FAILFAST"
    )
    required_cols = {
        key: coalesce(key, raise_error(f"{path} has no list '{key}'"))
        for key in LIST_KEYS.values()
    }
    return _explode_term_lists(term_lists.withColumns(required_cols))


def check_vocabulary_files(files: DataFrame) -> DataFrame:
    """Parse each file's JSON `content` into three list columns, setting `error` unless all are lists of strings."""
    # Parse elements as variants because a string field would also accept numbers. The JSON parser ignores trailing
    # data, so wrap the content in an array ending with a sentinel that the content cannot contain: its own hash.
    sentinel = sha2("content", 256)
    values = from_json(
        concat(lit("["), "content", lit(',{"proteins":["'), sentinel, lit('"]}]')),
        f"array<struct<{_lists_schema('variant')}>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    parsed = files.select("*", prevent_inlining(values).alias("values"))
    document = get("values", 0)
    parsed_sentinel = get(get("values", 1)["proteins"], 0)
    is_object = document.isNotNull() & (parsed_sentinel.try_cast("string") == sentinel)
    error = when(isnull("content"), "no content").when(
        ~is_object.eqNullSafe(True), "not one JSON object"
    )
    for key in LIST_KEYS.values():
        all_strings = forall(
            document[key], lambda element: schema_of_variant(element) == "STRING"
        )
        error = error.when(
            ~all_strings.eqNullSafe(True), f"'{key}' is not a list of strings"
        )
    list_cols = {
        key: document[key].try_cast("array<string>") for key in LIST_KEYS.values()
    }
    return parsed.withColumns({**list_cols, "error": error}).drop("values")


def vocabulary_file_terms(valid_files: DataFrame) -> DataFrame:
    """Explode validated vocabulary files into one (file_name, kind, term_ord, term) row per list element."""
    return _explode_term_lists(valid_files, "file_name")
