"""Remove boilerplate lines that recur across documents, even when their names, dates or counts vary.

Lines are parsed like log messages in He et al., "Drain: An Online Log Parsing Approach with Fixed Depth Tree"
(ICWS 2017). Variable tokens are masked, and each line is routed to a leaf of the parse tree by its token count and
then its leading tokens. Only lines in the same leaf can share a template.

A single leaf may hold much of the corpus, so lines are never compared pairwise. Instead, the remaining tokens are
split into six fields, each line generates candidate templates with some fields as wildcards, and the candidates are
counted. The result is therefore independent of line order, and no task has to hold an entire leaf.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    posexplode,
    replace,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from wardscore.llm.documents import (
    wrap_in_struct,
    let,
    row_key,
    sanitize_text,
    split_words,
)
from wardscore.operators.joins import lookup, aggregate_by_key
from wardscore.sources.scratch import Scratch, materialize

WILDCARD = "<*>"
N_FIELDS = 6

# A token is treated as a variable if it contains a digit or looks like an email address or URL.
_VARIABLE_TOKEN_PATTERN = "[0-9@]|://"
_MIN_WORD_SHARE, _MIN_FIXED_TOKENS = 0.25, 4
_TEXT = ["text_hash", "text_bytes"]
_SHAPE = ["leaf", "n_open", "fields"]


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree keyed on ``depth`` leading tokens. Within a leaf, up to ``open_fields`` of six fields may vary."""

    depth: int = 2
    open_fields: int = 3

    def tokens(self, line: Column) -> Column:
        """Tokenize a line and mask its variables. Lines of mostly variables are treated as data and not masked."""

        def mask_variables(words: Column) -> Column:
            n_fixed = F.size(
                F.filter(words, lambda word: ~word.rlike(_VARIABLE_TOKEN_PATTERN))
            )
            masked = transform(
                words,
                lambda word: when(
                    word.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD
                ).otherwise(word),
            )
            return when(n_fixed >= _MIN_WORD_SHARE * F.size(words), masked).otherwise(
                words
            )

        return when(
            line.rlike(_VARIABLE_TOKEN_PATTERN), let(split_words(line), mask_variables)
        ).otherwise(split_words(line))

    def shape(self, tokens: Column) -> list[Column]:
        """Return the line's shape: its leaf hash, its number of wildcard fields and a hash of each field."""
        size = F.size(tokens)
        n_remaining = greatest(size - self.depth, lit(0)).cast("long")
        bounds = [
            (n_remaining * field / N_FIELDS).cast("int") + self.depth + 1
            for field in range(N_FIELDS + 1)
        ]
        return [
            xxhash64(size, F.slice(tokens, 1, self.depth)).alias("leaf"),
            least(
                greatest(size - _MIN_FIXED_TOKENS, lit(0)), lit(self.open_fields)
            ).alias("n_open"),
            array(
                *(
                    F.hash(F.slice(tokens, start, end - start))
                    for start, end in pairwise(bounds)
                )
            ).alias("fields"),
        ]

    def proposals(self) -> Column:
        """Explode a shape into one candidate ``template_id`` per combination of wildcard fields."""

        def build_candidates(n_open: int) -> Column:
            field_combinations = combinations(range(N_FIELDS), N_FIELDS - n_open)
            template_ids = (
                xxhash64(
                    "leaf",
                    lit(combination_idx),
                    *(col("fields")[field] for field in fixed_fields)
                )
                for combination_idx, fixed_fields in enumerate(field_combinations)
            )
            return when(col("n_open") == n_open, array(*template_ids))

        return explode(
            coalesce(*map(build_candidates, range(self.open_fields + 1)))
        ).alias("template_id")


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 3,
    keep_first: bool = False,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Remove lines from ``text`` whose template occurs in at least ``min_documents`` distinct texts.

    All rows and columns are preserved; ``n_lines`` and ``n_lines_dropped`` are added or overwritten. Identical
    texts count once and get the same result, since exact duplicates are left to document deduplication. With
    ``keep_first``, a line is kept in the text with the smallest id that contains its template, so only repeats are
    removed; a document with a null id never counts as the first.

    Lines are split on line feeds. Blank lines and lines that repeat only within one text are kept. A null text
    stays null and has zero lines, a text with all lines removed becomes empty, and empty input gives empty output.
    """
    with Scratch(docs.sparkSession) as scratch:
        parsed = scratch.materialize(_parse_lines(docs, tree))
        recurring = _find_recurring_lines(parsed, min_documents, tree, scratch)
        if keep_first:
            recurring = recurring.filter(
                isnull("first_id") | (col("first_id") != col("owner_id"))
            )
        dropped_by_text = aggregate_by_key(
            recurring, _TEXT, collect_list("line_no").alias("dropped")
        )
        # Key the results by document id first, so that duplicate texts do not skew the join with the full documents.
        dropped_by_row = lookup(
            parsed.select("doc_id", *_TEXT).distinct(), dropped_by_text, _TEXT
        )
        dropped = materialize(
            dropped_by_row.select(
                struct("doc_id", "text_hash").alias("row_key"), "dropped"
            )
        )

    def concat_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), F.size(lines) - 1), "dropped")
        return concat_ws("\n", transform(line_numbers, lambda line_no: lines[line_no]))

    text = col("row.text")
    cleaned = when(isnull("dropped"), text).otherwise(
        let(split(text, "\n"), concat_remaining_lines)
    )
    n_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    joined = lookup(
        wrap_in_struct(docs.drop("n_lines", "n_lines_dropped"), row_key()),
        dropped,
        ["row_key"],
        "left",
    )
    return joined.select(
        col("row").withField("text", cleaned).alias("row"),
        when(text != "", n_newlines + 1).otherwise(0).cast("long").alias("n_lines"),
        zeroifnull(array_size("dropped")).cast("long").alias("n_lines_dropped"),
    ).select("row.*", "n_lines", "n_lines_dropped")


def find_recurring_templates(
    docs: DataFrame, min_documents: int = 3, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each ``template`` that ``drop_recurring_lines`` removes and its ``n_texts``. ``<*>`` marks variables."""
    with Scratch(docs.sparkSession) as scratch:
        parsed = scratch.materialize(_parse_lines(docs, tree))
        recurring = materialize(
            _find_recurring_lines(parsed, min_documents, tree, scratch)
        )
    lines = lookup(_tokenize_lines(docs, tree), recurring, [*_TEXT, "line_no"])
    tokens = lines.select(
        "template_id", posexplode("tokens").alias("position", "token")
    )
    token_or_wildcard = (
        when(F.min("token") == F.max("token"), F.min("token"))
        .otherwise(WILDCARD)
        .alias("token")
    )
    template_tokens = tokens.groupBy("template_id", "position").agg(token_or_wildcard)
    template = concat_ws(
        " ", sort_array(collect_list(struct("position", "token"))).token
    )
    counts = recurring.groupBy("template_id").agg(
        count_distinct(*_TEXT).alias("n_texts")
    )
    rendered_templates = template_tokens.groupBy("template_id").agg(
        template.alias("template")
    )
    return rendered_templates.join(counts, "template_id").select("template", "n_texts")


def _tokenize_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    text_key = xxhash64("text").alias("text_hash"), octet_length("text").alias(
        "text_bytes"
    )
    keyed = docs.select(
        "doc_id", *text_key, split(sanitize_text(), "\n").alias("lines")
    )
    lines = keyed.select("doc_id", *_TEXT, posexplode("lines").alias("line_no", "line"))
    return (
        lines.filter(col("line").rlike(r"\S"))
        .withColumn("tokens", tree.tokens(col("line")))
        .drop("line")
    )


def _parse_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    return _tokenize_lines(docs, tree).select(
        "doc_id", *_TEXT, "line_no", *tree.shape(col("tokens"))
    )


def _find_recurring_lines(
    lines: DataFrame, min_documents: int, tree: TemplateTree, scratch: Scratch
) -> DataFrame:
    """Return the lines of each distinct text that match a recurring template, each with its most frequent match.

    ``first_id`` is the smallest doc id with the same text; ``owner_id`` is the smallest that shares a template.
    """
    frequent_leaves = (
        lines.groupBy("leaf").count().filter(col("count") >= min_documents)
    )
    candidate_lines = lookup(
        lines, scratch.materialize(frequent_leaves), ["leaf"], "left_semi"
    )
    agg_exprs = F.min("doc_id").alias("first_id"), collect_set("line_no").alias(
        "line_numbers"
    )
    occurrences = scratch.materialize(
        candidate_lines.groupBy(*_TEXT, *_SHAPE).agg(*agg_exprs)
    )
    occurrences = occurrences.withColumn("shape_id", xxhash64(*_SHAPE))

    # The first min_documents texts per shape are enough to check the support threshold and find the smallest id.
    rank = row_number().over(
        Window.partitionBy("shape_id").orderBy(asc_nulls_last("first_id"), "text_hash")
    )
    ranked = occurrences.select(
        "shape_id", *_SHAPE, "text_hash", "first_id", rank.alias("place")
    )
    samples = scratch.materialize(ranked.filter(col("place") <= min_documents))
    samples = scratch.materialize(_with_recurring_fields(samples, min_documents))

    candidates = samples.select("text_hash", "first_id", tree.proposals()).groupBy(
        "template_id"
    )
    templates = candidates.agg(
        count_distinct("text_hash").alias("support"),
        F.min("first_id").alias("owner_id"),
    )
    templates = scratch.materialize(templates.filter(col("support") >= min_documents))

    shapes = samples.filter(col("place") == 1)
    matches = lookup(
        shapes.select("shape_id", tree.proposals()), templates, ["template_id"]
    )
    most_frequent = F.max(struct("support", "template_id")).template_id.alias(
        "template_id"
    )
    best_matches = aggregate_by_key(
        matches, ["shape_id"], most_frequent, F.min("owner_id").alias("owner_id")
    )
    line_no = explode("line_numbers").alias("line_no")
    return lookup(occurrences, best_matches, ["shape_id"]).select(
        *_TEXT, line_no, "first_id", "template_id", "owner_id"
    )


def _with_recurring_fields(samples: DataFrame, min_documents: int) -> DataFrame:
    """Keep only shapes with enough recurring fields to form a recurring template.

    A template can recur only if all its fixed fields do, so this prunes most lines before candidate generation.
    """
    fields = samples.select(
        "shape_id", "leaf", "n_open", posexplode("fields").alias("position", "field")
    )
    fields = fields.select(
        "shape_id", "n_open", xxhash64("leaf", "position", "field").alias("field")
    )
    recurring = aggregate_by_key(fields, ["field"], count("*").alias("uses")).filter(
        col("uses") >= min_documents
    )
    has_enough_fields = (count("*") >= N_FIELDS - F.max("n_open")).alias("enough")
    shapes = aggregate_by_key(
        lookup(fields, recurring, ["field"], "left_semi"),
        ["shape_id"],
        has_enough_fields,
    )
    return lookup(samples, shapes.filter("enough"), ["shape_id"], "left_semi")
