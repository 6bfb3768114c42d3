"""Remove boilerplate lines, including those with variable fields, using log template mining.

Lines are routed through a fixed-depth parse tree: first by token count, then by leading tokens,
with every token that contains a digit masked (He et al., Drain). Within a leaf, a line's tokens
with the highest support are constants and the rest are variable fields. Support is computed by
aggregation rather than incrementally, so the result is independent of row order and a skewed leaf
is not bottlenecked on a single task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from headroom.cluster import save_step
from headroom.llm.columns import DOC_KEY, TEXT, with_struct_fields, join_doc_annotations
from headroom.llm.inputs import read_corpus
from headroom.operators.frames import (
    to_aliased_columns,
    over_clause,
    project,
    aggregate_by,
)
from headroom.operators.joins import lookup_join

WILDCARD = "<*>"

_LINES = rf"split({TEXT}, '\n')"


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings: `depth` leading tokens select the leaf, `similarity` is the minimum
    fraction of tokens kept constant, and a template recurs if in at least `min_documents` documents.
    """

    depth: int = 2
    similarity: float = 0.6
    min_documents: int = 10


DEFAULT_TEMPLATE_TREE = TemplateTree()


def drop_template_lines(
    docs: DataFrame,
    tree: TemplateTree = DEFAULT_TEMPLATE_TREE,
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines from `text` whose template recurs across documents.

    Adds `n_lines`, `n_dropped` and the distinct `dropped_templates`. With `keep_first`, each
    template's lines are kept in the document with the smallest id, so one copy of a heavily
    duplicated text remains. Rows with the same id and text count as one document, and null ids
    sort first.

    Text is split on line feeds, lines are never truncated, and blank lines are always kept. Null
    text stays null and has zero lines. Other columns pass through unless an output column has the
    same name. Empty input produces empty output.
    """
    recurring_lines = find_recurring_lines(docs, tree)
    annotations = aggregate_by(
        recurring_lines.filter("NOT is_first") if keep_first else recurring_lines,
        ["doc_key"],
        dropped="collect_list(line_number)",
        templates="sort_array(collect_set(template))",
    )
    # Binding to a lambda argument is the only way to split the text once instead of once per line.
    cleaned_text = rf"""transform(array({_LINES}), lines -> array_join(
        transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n]), '\n'))[0]"""
    return join_doc_annotations(
        docs,
        annotations,
        text=f"if(dropped IS NULL, text, {cleaned_text})",
        n_lines=r"bigint(nvl(octet_length(text) - octet_length(replace(text, '\n')) + 1, 0))",
        n_dropped="bigint(coalesce(array_size(dropped), 0))",
        dropped_templates="coalesce(templates, array())",
    )


def find_recurring_lines(
    docs: DataFrame, tree: TemplateTree = DEFAULT_TEMPLATE_TREE
) -> DataFrame:
    """Return `doc_key`, `line_number`, `template` and `is_first` for lines whose template recurs."""
    texts = project(docs, doc_key=DOC_KEY, text="text")
    lines = save_step(_find_candidate_lines(texts, tree))
    shapes = aggregate_by(
        aggregate_by(
            lines, ["leaf", "shape_id", "doc_key"], line_number="min(line_number)"
        ),
        ["leaf", "shape_id"],
        documents="count(*)",
        example="min((doc_key, line_number))",
    )
    templates = save_step(
        _extract_templates(save_step(_join_shape_text(shapes, texts)), tree)
    )
    parsed_lines = lookup_join(
        lines, templates.select("shape_id", "template_id"), ["shape_id"], "inner"
    )
    template_docs = parsed_lines.select("template_id", "doc_key").distinct()
    doc_counts = aggregate_by(
        template_docs, ["template_id"], documents="count(*)", first_key="min(doc_key)"
    )
    recurring_templates = doc_counts.filter(f"documents >= {tree.min_documents}").join(
        templates.select("template_id", "template").distinct(), "template_id"
    )
    matched_lines = lookup_join(
        parsed_lines, recurring_templates, ["template_id"], "inner"
    )
    return project(
        matched_lines,
        "doc_key",
        "line_number",
        "template",
        is_first="doc_key = first_key",
    )


def _with_shape(lines: DataFrame) -> DataFrame:
    """Add `shape`: the `line` with whitespace normalized and tokens containing digits masked.
    If every token contains a digit, the line is data rather than a template and stays unmasked.
    """
    normalized = (
        r"trim(if(line RLIKE r'[\t-\r]|  ', regexp_replace(line, r'\s+', ' '), line))"
    )
    masked = rf"regexp_replace(spaced, r'(?<![^ ])[^ \d]*+\d[^ ]*', '{WILDCARD}')"
    should_mask = r"spaced RLIKE r'\d' AND spaced RLIKE r'(?<![^ ])[^ \d]++(?![^ ])'"
    for exprs in (
        {"spaced": normalized},
        {"shape": f"if({should_mask}, {masked}, spaced)"},
    ):
        lines = with_struct_fields(lines, struct(*to_aliased_columns(**exprs)))
    return lines


def _find_candidate_lines(texts: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return lines in leaves large enough for a template to recur, with hashes instead of text."""
    line_shapes = _with_shape(
        texts.selectExpr("doc_key", f"posexplode({_LINES}) (line_number, line)")
    )
    n_tokens = "octet_length(shape) - octet_length(replace(shape, ' ')) + 1"
    lines = save_step(
        project(
            line_shapes.filter("shape != ''"),
            "doc_key",
            "line_number",
            leaf=f"xxhash64({n_tokens}, substring_index(shape, ' ', {tree.depth}))",
            shape_id="xxhash64(shape)",
        )
    )
    large_leaves = aggregate_by(lines, ["leaf"], size="count(*)").filter(
        f"size >= {tree.min_documents}"
    )
    return lookup_join(lines, large_leaves, ["leaf"], "semi").distinct()


def _join_shape_text(shapes: DataFrame, texts: DataFrame) -> DataFrame:
    """Recover each shape's text from its example line, and add the number of shapes in its leaf."""
    leaf_counts = aggregate_by(shapes, ["leaf"], shapes_in_leaf="count(*)")
    columns = ["leaf", "shape_id", "documents", "shapes_in_leaf"]
    shapes_by_doc = aggregate_by(
        lookup_join(shapes, leaf_counts, ["leaf"]).select(*columns, "example.*"),
        ["doc_key"],
        wanted=f"collect_list(struct({', '.join(columns)}, line_number))",
    )
    example_docs = lookup_join(texts, shapes_by_doc, ["doc_key"], "inner")
    split_docs = with_struct_fields(
        example_docs, struct(*to_aliased_columns(lines=_LINES))
    )
    example_lines_expr = (
        "transform(wanted, it -> named_struct('it', it, 'line', lines[it.line_number]))"
    )
    lines = _with_shape(split_docs.selectExpr(f"inline({example_lines_expr})"))
    return lines.select("it.*", "shape").distinct()


def _extract_templates(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the `template` and its hash, `template_id`, for each `shape_id`.

    A token's support is the number of documents that contain it at that position, summed over the
    shapes in the leaf. The tokens with the highest support, including ties, are kept as constants.
    The constants must extend beyond the leading tokens.
    """
    token_key = ["leaf", "position", "token"]
    tokens = shapes.filter("shapes_in_leaf > 1").selectExpr(
        "leaf",
        "shape_id",
        "documents",
        "posexplode(split(shape, ' ')) (position, token)",
    )
    token_support = aggregate_by(
        tokens, token_key, shared="sum(documents)", shapes="count(*)"
    )
    ranked_tokens = project(
        lookup_join(tokens, token_support.filter("shapes > 1"), token_key),
        "shape_id",
        "position",
        "token",
        better=f"rank() {over_clause(['shape_id'], 'coalesce(shared, documents) DESC')} - 1",
        n_tokens=f"count(*) {over_clause(['shape_id'])}",
    )
    is_constant = f"better < greatest(n_tokens * {tree.similarity}, {tree.depth + 1})"
    fields = f"sort_array(collect_list((position, if({is_constant}, token, '{WILDCARD}') AS token)))"
    templates = aggregate_by(
        ranked_tokens, ["shape_id"], template=f"array_join({fields}.token, ' ')"
    )
    singleton_shapes = shapes.filter("shapes_in_leaf = 1").select("shape_id", "shape")
    return project(
        templates.union(singleton_shapes), "*", template_id="xxhash64(template)"
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with boilerplate lines removed, along with the matched templates."""
    return drop_template_lines(read_corpus(spark, data_dir).select("doc_id", "text"))
