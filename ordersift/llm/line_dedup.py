"""Remove boilerplate lines whose template recurs across documents, using only built-in Spark functions.

Lines are parsed like log messages (He et al., "Drain: an online log parsing approach with fixed depth tree", 2017).
Tokens containing a digit are first masked with a wildcard. The parse tree routes each line to a leaf by token count
and then by each leading token. Within a leaf, lines that match in most positions share a template, and the remaining
positions are variable fields.

The original algorithm is sequential and depends on input order. Here the distinct lines of a leaf (its shapes) are
clustered in descending order of frequency. A shape becomes the leader of a new template unless it is similar to an
earlier leader, and every shape is assigned to the leader it matches in the most positions. Shapes are compared only
with leaders, one batch at a time, so no task has to hold an entire leaf in memory.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.functions.hashing import hash_128
from ordersift.llm.corpus import (
    WORD_PATTERN,
    bind_once,
    null_safe_doc_id,
    text_or_empty,
)
from ordersift.operators.components import connected_components, star_edges
from ordersift.operators.joins import (
    GROUP_ROWS,
    lookup_join,
    lookup_join_by_id,
    with_group_aggregates,
)
from ordersift.operators.ordering import top_per_group
from ordersift.operators.scratch import materialize

DEFAULT_MIN_DOCUMENTS = 5
DEFAULT_LEADING_TOKENS = 3
DEFAULT_SIMILARITY = 0.7

_WILDCARD = "<*>"

# The batch size limits row width. It affects the number of iterations but not the result.
_BATCH_SHAPES = 1_000
_BATCH_TOKENS = 2**16

# Composite key that identifies a document even when ids are null or duplicated.
_DOCUMENT_KEY_COLUMNS = ["doc_key", "text_key"]


def dedup_lines(
    docs: DataFrame,
    min_documents: int = DEFAULT_MIN_DOCUMENTS,
    leading_tokens: int = DEFAULT_LEADING_TOKENS,
    similarity: float = DEFAULT_SIMILARITY,
    keep_first: bool = True,
) -> DataFrame:
    """Drop the lines whose template occurs in at least ``min_documents`` documents.

    With ``keep_first``, each template's lines are retained in the document with the smallest id, so frequently copied
    text is not removed from the corpus entirely. ``similarity`` is the minimum fraction of token positions in which a
    line must match its template.

    Returns one row per input row: the original row as the struct ``document``, ``doc_id``, ``text`` (the remaining
    lines, unchanged and in order), ``n_lines`` and ``n_dropped``. Lines are split on ``\\n``, and blank lines are always
    retained. Null text stays null; null and empty texts have zero lines. Rows with the same id and text count as one
    document and get the same result. Null ids sort first. Text is never truncated, and empty input gives empty output.
    """
    keyed_docs = docs.select(
        null_safe_doc_id().alias("doc_key"),
        F.xxhash64(text_or_empty()).alias("text_key"),
        F.struct("*").alias("document"),
    )
    texts = keyed_docs.select(
        *_DOCUMENT_KEY_COLUMNS, F.split("document.text", "\n").alias("lines")
    )
    lines = materialize(_parse_lines(texts, leading_tokens, similarity)).rows
    fields = materialize(
        _explode_fields(texts, lines, min_documents, leading_tokens)
    ).rows
    templated_lines = lookup_join(
        lines.drop("leaf"),
        _assign_templates(fields, leading_tokens, similarity),
        "shape",
    )
    grouped_lines = templated_lines.groupBy(
        F.coalesce("template", "shape").alias("template"), *_DOCUMENT_KEY_COLUMNS
    )
    occurrences = materialize(
        grouped_lines.agg(F.collect_set("line_number").alias("line_numbers"))
    ).rows
    first_doc_key = F.min(F.struct(*_DOCUMENT_KEY_COLUMNS)).alias("first")
    boilerplate = with_group_aggregates(
        occurrences,
        "template",
        first_doc_key,
        having=F.col(GROUP_ROWS) >= min_documents,
    )
    if keep_first:
        boilerplate = boilerplate.filter(
            F.struct(*_DOCUMENT_KEY_COLUMNS) != F.col("first")
        )
    lines_to_drop = boilerplate.groupBy(_DOCUMENT_KEY_COLUMNS).agg(
        F.flatten(F.collect_list("line_numbers")).alias("dropped")
    )

    text = F.col("document.text")
    return lookup_join_by_id(keyed_docs, lines_to_drop, _DOCUMENT_KEY_COLUMNS).select(
        "document",
        "document.doc_id",
        F.when(F.isnull("dropped"), text)
        .otherwise(_remove_lines(text, F.col("dropped")))
        .alias("text"),
        F.when(text != "", F.array_size(F.split(text, "\n")))
        .otherwise(0)
        .cast("bigint")
        .alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def drop_boilerplate(
    docs: DataFrame, min_documents: int = DEFAULT_MIN_DOCUMENTS
) -> DataFrame:
    """Apply ``dedup_lines``, preserving all input columns, and drop modified documents that have no words left.

    If an ``n_chars`` column exists, it is recomputed for rows whose text changed.
    """
    is_modified = F.col("n_dropped") > 0
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", F.when(is_modified, length).otherwise(F.col("document.n_chars"))
        )
    cleaned_docs = dedup_lines(docs, min_documents).filter(
        ~is_modified | F.col("text").rlike(WORD_PATTERN)
    )
    return cleaned_docs.select(document.alias("document")).select("document.*")


def _mask_numeric_tokens(line: Column) -> Column:
    """Normalize whitespace and replace each token containing a digit with a wildcard."""
    normalized = F.regexp_replace(line, r"\s+", " ")
    masked = F.regexp_replace(normalized, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", _WILDCARD)
    # Most lines need neither replacement, and this check is much cheaper than running them.
    return F.trim(
        F.when(line.rlike(r"[0-9\x09-\x0D]") | line.contains("  "), masked).otherwise(
            line
        )
    )


def _parse_lines(texts: DataFrame, leading_tokens: int, similarity: float) -> DataFrame:
    """Return the ``leaf`` and ``shape`` (a hash of all masked tokens) of each non-blank line.

    If the leading tokens alone meet the similarity threshold, all lines in the leaf share a template and get one shape.
    """
    masked = F.col("masked")
    n_spaces = F.octet_length(masked) - F.octet_length(F.replace(masked, F.lit(" ")))
    prefix = F.substring_index(masked, " ", leading_tokens)
    leaf = F.xxhash64(n_spaces, prefix)
    shape = F.when(
        leading_tokens / (n_spaces + 1) >= similarity, hash_128(n_spaces, prefix)
    ).otherwise(hash_128(masked))
    return (
        texts.select(
            *_DOCUMENT_KEY_COLUMNS,
            F.posexplode_outer("lines").alias("line_number", "line"),
        )
        # The explode blocks predicate pushdown, so the masked line is not recomputed for the filter.
        .select(
            *_DOCUMENT_KEY_COLUMNS,
            "line_number",
            F.explode(F.array(_mask_numeric_tokens(F.col("line")))).alias("masked"),
        )
        .filter(masked != "")
        .select(
            *_DOCUMENT_KEY_COLUMNS,
            "line_number",
            leaf.alias("leaf"),
            shape.alias("shape"),
        )
    )


def _explode_fields(
    texts: DataFrame, lines: DataFrame, min_documents: int, leading_tokens: int
) -> DataFrame:
    """Return one row per shape and non-leading token, for leaves with multiple shapes and enough lines.

    ``field`` is a hash of the leaf, position and token. Each shape is tokenized from one representative line. ``rank``
    orders the shapes in a leaf by log2 frequency (high bits), with a hash as the tiebreaker (low bits).
    """
    representative = F.min(F.struct(*_DOCUMENT_KEY_COLUMNS, "line_number")).alias(
        "example"
    )
    has_multiple_shapes = (F.min("shape.low") != F.max("shape.low")).alias("is_mixed")
    candidate_lines = with_group_aggregates(
        lines,
        "leaf",
        has_multiple_shapes,
        having=F.col("is_mixed") & (F.col(GROUP_ROWS) >= min_documents),
    )
    rank = F.shiftleft(F.floor(F.log2(F.count("*"))), 57) + F.shiftrightunsigned(
        "shape.low", 7
    )
    representatives_by_doc = (
        candidate_lines.groupBy("leaf", "shape")
        .agg(rank.alias("rank"), representative)
        .select("example.*", "leaf", "shape", "rank")
        .groupBy(_DOCUMENT_KEY_COLUMNS)
        .agg(
            F.collect_list(F.struct("line_number", "leaf", "shape", "rank")).alias(
                "wanted"
            )
        )
    )
    representative_lines = F.transform(
        "wanted",
        lambda entry: entry.withField("line", F.col("lines")[entry["line_number"]]),
    )
    return (
        lookup_join_by_id(texts, representatives_by_doc, _DOCUMENT_KEY_COLUMNS, "inner")
        .select(F.inline_outer(representative_lines))
        .dropDuplicates(["shape"])
        .select(
            "leaf",
            "shape",
            "rank",
            F.split(_mask_numeric_tokens(F.col("line")), " ").alias("tokens"),
        )
        .withColumn("n_tokens", F.array_size("tokens"))
        .select(
            "leaf",
            "shape",
            "rank",
            "n_tokens",
            F.posexplode_outer("tokens").alias("position", "token"),
        )
        .filter(F.col("position") >= leading_tokens)
        .select(
            "leaf",
            "shape",
            "rank",
            "n_tokens",
            F.xxhash64("leaf", "position", "token").alias("field"),
        )
    )


def _assign_templates(
    fields: DataFrame, leading_tokens: int, similarity: float
) -> DataFrame:
    """Map each ``shape`` to its ``template`` (its leader's shape). Shapes omitted from the result match no other shape.

    A ``family`` is a candidate group containing every shape that could be similar to one of its members. Each family
    starts as a leaf and is processed iteratively until all its shapes have a leader.
    """
    shapes = materialize(_find_candidate_shapes(fields, leading_tokens, similarity))
    if not shapes.count:
        return shapes.rows.select("shape", "best.template")
    assignments: list[DataFrame] = []
    while True:
        scored_shapes = materialize(_assign_best_leader(shapes.rows))
        shapes.discard()
        pending_groups = materialize(
            scored_shapes.rows.filter(F.isnull("best")).select("family").distinct()
        )
        if not pending_groups.count:
            return reduce(
                DataFrame.union,
                assignments,
                scored_shapes.rows.select("shape", "best.template"),
            )
        resolved_shapes = lookup_join(
            scored_shapes.rows, pending_groups, "family", "anti"
        )
        pending_shapes = lookup_join(
            scored_shapes.rows, pending_groups, "family", "semi"
        )
        shapes = materialize(
            pending_shapes if assignments else _split_candidate_groups(pending_shapes)
        )
        assignments.append(
            materialize(resolved_shapes.select("shape", "best.template")).rows
        )
        scored_shapes.discard()


def _find_candidate_shapes(
    fields: DataFrame, leading_tokens: int, similarity: float
) -> DataFrame:
    """Return shapes with at least the ``needed`` number of shared ``fields`` for a match, with fields sorted rarest first.

    ``best`` tracks the best-matching leader so far and is initialized to null.
    """
    n_tokens = F.col("n_tokens")
    # Floating-point error can put the product just above an integer, so check the ratio instead of using ceil.
    lower_bound = F.floor(n_tokens * similarity)
    min_matches = (
        F.when(lower_bound / n_tokens >= similarity, lower_bound).otherwise(
            lower_bound + 1
        )
        - leading_tokens
    )
    null_leader = F.lit(None).cast(
        "struct<agreement: int, rank: bigint, template: struct<high: bigint, low: bigint>>"
    )
    return (
        with_group_aggregates(
            fields, "field", F.count("*").alias("holders"), having=F.col(GROUP_ROWS) > 1
        )
        .groupBy(F.col("leaf").alias("family"), "shape", "rank", "n_tokens")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "field")))["field"].alias(
                "fields"
            )
        )
        .withColumns({"needed": min_matches, "best": null_leader})
        .filter(F.array_size("fields") >= F.col("needed"))
    )


def _select_next_leaders(shapes: DataFrame) -> DataFrame:
    """Select the next leaders (``founders``) for each ``family`` from its highest-ranked unassigned shapes."""
    batch = top_per_group(
        shapes.filter(F.isnull("best")),
        ["family"],
        [F.desc("rank"), F.desc("shape")],
        _BATCH_SHAPES,
    )
    candidates = F.sort_array(
        F.collect_list(F.struct("rank", "shape", "needed", "fields")), asc=False
    )

    def add_if_unmatched(leaders: Column, candidate: Column) -> Column:
        has_match = F.exists(
            leaders,
            lambda leader: _count_matching_tokens(candidate["fields"], leader)
            >= candidate["needed"],
        )
        return F.when(has_match, leaders).otherwise(
            F.concat(leaders, F.array(candidate))
        )

    return (
        batch.filter(
            (F.col("position") - 1).cast("bigint") * F.col("n_tokens") < _BATCH_TOKENS
        )
        .groupBy("family")
        .agg(candidates.alias("members"))
        .select(
            "family",
            F.aggregate("members", F.slice("members", 1, 0), add_if_unmatched).alias(
                "founders"
            ),
        )
    )


def _assign_best_leader(shapes: DataFrame) -> DataFrame:
    """Update each shape's ``best`` match against its family's next leaders. Ties go to the higher-ranked leader."""

    def score_leader(leader: Column) -> Column:
        n_matches = _count_matching_tokens(F.col("fields"), leader)
        return F.struct(
            n_matches.alias("agreement"),
            leader["rank"].alias("rank"),
            leader["shape"].alias("template"),
        )

    best_match = F.array_max(
        F.filter(
            F.transform("founders", score_leader),
            lambda score: score["agreement"] >= F.col("needed"),
        )
    )
    with_leaders = lookup_join(shapes, _select_next_leaders(shapes), "family")
    return with_leaders.withColumn("best", F.greatest("best", best_match)).drop(
        "founders"
    )


def _count_matching_tokens(fields: Column, leader: Column) -> Column:
    """Count the non-leading positions where a shape and the leader have the same token."""
    return F.array_size(F.array_intersect(fields, leader["fields"]))


def _split_candidate_groups(shapes: DataFrame) -> DataFrame:
    """Split leaves into connected components to avoid comparing unrelated templates. Similar shapes stay together.

    Uses prefix filtering: the rarest field shared by two similar shapes is never in the last ``needed - 1`` of either.
    """
    prefix_fields = F.slice(
        "fields", 1, (F.array_size("fields") - F.col("needed") + 1).cast("int")
    )
    shape_fields = materialize(
        shapes.select("shape", F.explode(prefix_fields).alias("field"))
    ).rows
    components = connected_components(star_edges(shape_fields, "shape", "field")).toDF(
        "shape", "group"
    )
    group_key = F.xxhash64(F.coalesce("group", "shape"))
    return (
        lookup_join_by_id(shapes, components, "shape")
        .withColumn("family", group_key)
        .drop("group")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.array_size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return bind_once(F.split(text, "\n"), join_remaining_lines)
