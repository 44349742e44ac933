import random
from collections import Counter, defaultdict

from cdcflow.llm.boilerplate import drop_boilerplate
from tests.llm.corpus import (
    collect_multiset,
    documents,
    apply_random_edits,
    has_python_udf,
    generate_edge_case_rows,
    generate_prose,
)


def brute_force_boilerplate(rows, max_ratio, min_pages):
    pages_by_host = defaultdict(set)
    for _, text, _, host in rows:
        pages_by_host[host or ""].add(text or "")
    expected = Counter()
    for doc_id, text, _, host in rows:
        host_pages = pages_by_host[host or ""]
        line_counts = Counter(
            line
            for page in host_pages
            for line in {line.strip(" \t\r\v\f") for line in page.split("\n")}
        )
        boilerplate = {
            line
            for line, n in line_counts.items()
            if line and n >= min_pages and n / len(host_pages) > max_ratio
        }
        lines = (text or "").split("\n")
        content_lines = [
            line for line in lines if line.strip(" \t\r\v\f") not in boilerplate
        ]
        expected[
            doc_id,
            None if text is None else "\n".join(content_lines),
            len(lines) - len(content_lines),
        ] += 1
    return expected


def test_matches_brute_force_and_preserves_other_columns(spark):
    rng = random.Random(3)
    menu_lines = [f"Menu entry {n}" for n in range(14)]
    rows = []
    for doc_id in range(120):
        lines = [
            generate_prose(rng, 6),
            "",
            *(
                rng.choice(["", " "]) + line
                for n, line in enumerate(menu_lines)
                if rng.random() < n / 25
            ),
        ]
        rows.append(
            (
                doc_id,
                "\n".join(lines + lines[2:3]),
                "en",
                rng.choice(["hot", "hot", "cold", None, ""]),
            )
        )
    rows += [
        (200, "Menu entry 13", "en", "hot"),
        (201, "Menu entry 13\nAlone here", "en", "tiny"),
    ]
    rows += [
        (doc_id, text, None, "hot") for doc_id, text in generate_edge_case_rows(rng)
    ]
    docs_df = documents(spark, rows)
    cleaned_df = drop_boilerplate(docs_df, max_ratio=0.2, min_pages=3)
    assert collect_multiset(
        cleaned_df, "doc_id", "text", "n_dropped_lines"
    ) == brute_force_boilerplate(rows, 0.2, 3)
    assert cleaned_df.columns == docs_df.columns and collect_multiset(
        cleaned_df, "host", "line"
    ) == {("host", "line"): len(rows)}
    assert not has_python_udf(cleaned_df)


def test_keeps_lines_at_max_ratio_and_counts_duplicate_pages_once(spark):
    rows = [
        (n, f"page {n}" + "\nhalf" * (n < 2) + "\nmost" * (n < 3), "en", "a")
        for n in range(4)
    ]
    rows += [(n, "A much copied article", "en", "b") for n in range(10, 20)]
    text_by_id = dict(
        drop_boilerplate(documents(spark, rows), max_ratio=0.5, min_pages=2)
        .select("doc_id", "text")
        .collect()
    )
    assert [text_by_id[n] for n in (0, 2, 10)] == [
        "page 0\nhalf",
        "page 2",
        "A much copied article",
    ]


def test_removes_footer_but_preserves_body_of_near_duplicates(spark):
    rng = random.Random(7)
    article = generate_prose(rng, 400)
    footer = generate_prose(rng, 30).replace("\n", " ")
    bodies = [
        article,
        *(apply_random_edits(rng, article, 6) for _ in range(29)),
        *(generate_prose(rng, 100) for _ in range(200)),
    ]
    cleaned_df = drop_boilerplate(
        documents(
            spark,
            [(n, f"{body}\n{footer}", "en", "a") for n, body in enumerate(bodies)],
        )
    )
    assert collect_multiset(cleaned_df, "doc_id", "text") == Counter(enumerate(bodies))


def test_empty_input(spark):
    assert drop_boilerplate(documents(spark, [])).isEmpty()
