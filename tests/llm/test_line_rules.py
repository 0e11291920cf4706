import random
import re
from collections import Counter

from fleetgauge.llm.jobs import apply_quality_rules
from fleetgauge.llm.line_rules import judge_documents, strip_boilerplate
from tests.llm.support import (
    document,
    make_documents_df,
    sort_rows,
    make_documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    split_words,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(row: dict) -> tuple:
    text = row["text"] or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        row["doc_id"],
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(["a ", "b\n", "#\r\n", "\n"], [6, 2, 1, 1], k=n))
        for n in range(120)
    ]
    rows = [
        *make_documents(
            [
                *texts,
                "a " * 8,
                "a " * 9,
                generate_text(1, 50) + "\n" + generate_text(1, 12),
            ]
        ),
        *make_edge_case_rows(),
    ]
    assert collect_sorted_rows(
        judge_documents(make_documents_df(spark, rows)), *COUNT_COLUMNS
    ) == sort_rows(map(brute_force, rows))


def test_strips_per_host_boilerplate_and_rejects_documents_with_too_little_text_left(
    spark,
):
    def make_boilerplate(n: int) -> str:
        return f"Page {n} of  THIS site\n" + generate_text(0, 34)

    rows = [
        *(
            document(n, f"{generate_text(n + 1, 60)}\n{make_boilerplate(n)}")
            for n in range(5)
        ),
        document(5, f"{make_boilerplate(77).lower()}\nonly these words"),
        document(6, make_boilerplate(1), source="b"),
        *(document(7 + n, generate_text(50, 40)) for n in range(6)),
        *(
            document(
                20 + n,
                f"{make_boilerplate(n)}\n{generate_text(n + 60, 5)}",
                source=None,
            )
            for n in range(4)
        ),
    ]
    docs = make_documents_df(spark, rows)
    results_by_id = {
        row.doc_id: (row.kept, row.n_removed_words)
        for row in judge_documents(docs).collect()
    }
    assert results_by_id == {
        **dict.fromkeys(range(5), (True, 39)),
        **dict.fromkeys(range(6, 13), (True, 0)),
        **dict.fromkeys((5, 20, 21, 22, 23), (False, 39)),
    }
    stripped_df = strip_boilerplate(docs)
    assert stripped_df.columns == docs.columns and stripped_df.count() == 12
    assert stripped_df.filter("doc_id = 3").first().text == generate_text(4, 60)


def test_job_matches_brute_force_when_filtering_by_line_frequency(spark, tmp_path):
    rng = random.Random(8)

    def make_text() -> str:
        boilerplate = [
            f"{generate_text(int(rng.expovariate(0.1)), 9)} {rng.randrange(99)}"
            for _ in range(rng.randint(0, 4))
        ]
        return "\n".join(
            [
                *map(rng.choice((str, str.upper)), boilerplate),
                generate_text(rng.random(), rng.randint(1, 40)),
            ]
        )

    def get_line_keys(row: dict) -> list[tuple]:
        normalized_text = re.sub("[0-9]+", "0", row["text"].lower())
        return [
            (row["source"], *split_words(line)) for line in normalized_text.split("\n")
        ]

    rows = [document(n, make_text(), source=rng.choice("aab")) for n in range(200)]
    doc_frequency = Counter(key for row in rows for key in set(get_line_keys(row)))

    def compute_expected_row(row: dict) -> tuple:
        counts = brute_force(row)
        n_remaining_words = sum(
            len(key) - 1 for key in get_line_keys(row) if doc_frequency[key] <= 3
        )
        return (
            *counts,
            not counts[-1]
            and n_remaining_words >= 10
            and n_remaining_words >= 0.4 * counts[1],
        )

    expected = sort_rows(map(compute_expected_row, rows))
    assert (
        min(
            Counter(row[-2:] for row in expected)[False, kept] for kept in (True, False)
        )
        > 20
    )
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        collect_sorted_rows(
            apply_quality_rules(spark, str(tmp_path)), *COUNT_COLUMNS, "kept"
        )
        == expected
    )
