import re
from collections import Counter, defaultdict

from headroom.llm.line_templates import (
    TemplateTree,
    boilerplate_removal,
    drop_template_lines,
)
from tests.llm.corpus import (
    with_conflicting_columns,
    make_documents_df,
    make_edge_case_docs,
    generate_random_text,
    load_sample_docs,
    split_words,
)
from tests.support import assert_same_rows, rows_of, values

MIN_THREE_DOCS_TREE = TemplateTree(min_documents=3)


def shape_of(line):
    masked = tuple(
        "<*>" if re.search("[0-9]", token) else token for token in split_words(line)
    )
    return (
        masked
        if any(not re.search("[0-9]", t) for t in split_words(line))
        else tuple(split_words(line))
    )


def reference_template_removal(docs, tree):
    docs_by_shape = defaultdict(set)
    support = Counter()
    for doc in docs:
        for shape in filter(None, map(shape_of, (doc[1] or "").split("\n"))):
            docs_by_shape[shape].add(doc)
    for shape, shape_docs in docs_by_shape.items():
        support.update(
            {
                (len(shape), shape[: tree.depth], *t): len(shape_docs)
                for t in enumerate(shape)
            }
        )

    templates, docs_by_template = {}, defaultdict(set)
    for shape, shape_docs in docs_by_shape.items():
        token_support = [
            support[len(shape), shape[: tree.depth], *token]
            for token in enumerate(shape)
        ]
        ranked, min_constants = sorted(token_support)[::-1], max(
            len(shape) * tree.similarity, tree.depth + 1
        )
        fields = (
            t if ranked.index(n) < min_constants - 1e-9 else "<*>"
            for t, n in zip(shape, token_support)
        )
        templates[shape] = " ".join(fields)
        docs_by_template[templates[shape]] |= shape_docs

    for doc_id, text in docs:
        lines = [] if text is None else text.split("\n")
        content_lines = [
            line
            for line in lines
            if len(docs_by_template[templates.get(shape_of(line))]) < tree.min_documents
        ]
        counts = {"n_lines": len(lines), "n_dropped": len(lines) - len(content_lines)}
        yield {"doc_id": doc_id, "text": text and "\n".join(content_lines)} | counts


def test_sample_boilerplate_removal_matches_reference(spark, sample_dir):
    actual = rows_of(boilerplate_removal(spark, sample_dir).drop("dropped_templates"))
    assert_same_rows(
        actual,
        list(reference_template_removal(load_sample_docs(sample_dir), TemplateTree())),
    )
    assert (
        0
        < sum(row["n_dropped"] for row in actual)
        < 0.1 * sum(row["n_lines"] for row in actual)
    )


def test_masks_variable_fields_and_keeps_prose_in_same_leaf(spark):
    def make_content(n):
        return f"Posted by {generate_random_text(n, 5)}\n\n{n} {n + 1} 3.5"

    def make_page(n):
        byline = f"Posted by {generate_random_text(100 + n, 1)} on 2024-01-{n} in {generate_random_text(200 + n % 2, 1)}"
        return f"{byline}\n{make_content(n)}\n  Page\t{n} of 99\r"

    result_df = drop_template_lines(
        make_documents_df(spark, [(n, make_page(n)) for n in range(12)])
    )
    templates = ["Page <*> of <*>", "Posted by <*> on <*> in <*>"]
    assert sorted(values(result_df)) == [
        (n, make_content(n), 5, 2, templates) for n in range(12)
    ]


def test_template_must_occur_in_distinct_documents(spark):
    docs = [(1, "again\nagain\nagain\ntwice"), (2, "twice"), (2, "twice"), (2, "twice")]
    assert (
        values(
            drop_template_lines(make_documents_df(spark, docs), MIN_THREE_DOCS_TREE),
            "doc_id",
            "text",
        )
        == docs
    )


def test_keep_first_preserves_lines_in_first_document(spark):
    docs_df = make_documents_df(
        spark, [(7, "menu\na"), (5, "b\nmenu\nmenu"), (6, "menu")]
    )
    result_df = drop_template_lines(docs_df, MIN_THREE_DOCS_TREE, keep_first=True)
    assert values(result_df, "doc_id", "text") == [
        (5, "b\nmenu\nmenu"),
        (6, ""),
        (7, "a"),
    ]


def test_handles_edge_cases(spark):
    docs = make_edge_case_docs() + [
        (doc_id, f"{text}\nall rights reserved\n")
        for doc_id, text in make_edge_case_docs()
    ]
    result_df = drop_template_lines(
        with_conflicting_columns(make_documents_df(spark, docs)), MIN_THREE_DOCS_TREE
    )
    actual = rows_of(result_df.select("doc_id", "text", "n_lines", "n_dropped"))
    assert_same_rows(
        actual, list(reference_template_removal(docs, MIN_THREE_DOCS_TREE))
    )
    assert values(result_df.select("dropped", "doc_key").distinct()) == [
        ("theirs", "theirs")
    ]
    assert drop_template_lines(make_documents_df(spark, [])).isEmpty()
