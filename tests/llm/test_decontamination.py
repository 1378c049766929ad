import math
import random
import re
from collections import Counter

import pytest
import xxhash

from strongroom.llm import jobs
from strongroom.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    flag_contaminated,
)
from strongroom.operators.frames import create_local_frame
from tests.helpers import row_multiset, values
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)

BENCHMARK_ITEMS = [
    (n, generate_text(f"item {n}", num_words))
    for n, num_words in enumerate([5, 12, 40, 40, 60, 90])
]


def make_benchmark_df(spark, rows):
    return create_local_frame(spark, rows, "item_id bigint, text string")


def shingles(text):
    words = re.findall(r"\w+", text.lower())
    return [" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]


def reference_simhash(features, weights):
    weighted_hashes = [
        (xxhash.xxh64_intdigest(s.encode(), 42), weights[s]) for s in features
    ]
    return sum(
        (sum(w if h >> b & 1 else -w for h, w in weighted_hashes) > 0) << b
        for b in range(64)
    )


def brute_force_best_matches(rows, items, radius):
    """Yield each document's best match by comparing every window with every benchmark item."""
    items = {item_id: shingles(text) for item_id, text in items}
    item_freqs = Counter(
        s for item_shingles in items.values() for s in set(item_shingles)
    )
    weights = {s: math.ceil(1_000 / (1 + math.log(n))) for s, n in item_freqs.items()}
    for doc_id, text in rows:
        doc_shingles, matches = shingles(text), []
        for item_id, item in items.items():
            vocabulary = {
                s for other in items.values() if len(other) == len(item) for s in other
            }
            for start in range(max(len(doc_shingles) - len(item) + 1, 1)):
                window = doc_shingles[start : start + len(item)]
                intersection = list((Counter(window) & Counter(item)).elements())
                union_weight = sum(map(weights.get, item)) + 1_000 * (
                    len(window) - len(intersection)
                )
                if (
                    similarity := sum(map(weights.get, intersection)) / union_weight
                ) >= 0.8:
                    window_simhash = reference_simhash(
                        [s for s in window if s in vocabulary], weights
                    )
                    if (
                        window_simhash ^ reference_simhash(item, weights)
                    ).bit_count() <= radius:
                        matches.append((-similarity, start, item_id))
        if matches:
            neg_similarity, start, item_id = min(matches)
            yield doc_id, len(
                {match[2] for match in matches}
            ), item_id, -neg_similarity, start


def generate_edited_copies(items, count):
    rng = random.Random(0)
    for n in range(count):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = ["edit"] * rng.randint(0, 1)
        yield n, f"{generate_text(n, n % 3 * 20)} {' '.join(words)} {generate_text(n + 500, n % 2 * 15)}"


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(radius=5, blocks=3)], ids=["14", "5"]
)
def test_matches_agree_with_brute_force(spark, either_plan, matching):
    items = [*BENCHMARK_ITEMS, (9, f"{BENCHMARK_ITEMS[4][1]} and more")]
    rows = list(generate_edited_copies(items, 70))
    result_df = flag_contaminated(
        documents(spark, rows), make_benchmark_df(spark, items), matching
    )
    expected = Counter(brute_force_best_matches(rows, items, matching.radius))
    assert (
        row_multiset(result_df.filter("contaminated").drop("contaminated")) == expected
    )
    assert 20 < len(expected) < 65 and any(row[3] < 1 for row in expected)


def test_default_radius_has_high_recall():
    rows = list(generate_edited_copies(BENCHMARK_ITEMS[3:], 200))
    radii = (MatchConfig().radius, 64)
    num_found, num_total = (
        len(list(brute_force_best_matches(rows, BENCHMARK_ITEMS[3:], r))) for r in radii
    )
    assert num_found >= 0.99 * num_total > 100


def test_shared_prompt_alone_is_not_contamination(spark):
    items = [
        (n, f"{generate_text('prompt', 90)} {generate_text(n, 8)}") for n in range(30)
    ]
    rows = [
        (1, f"{generate_text('prompt', 90)} {generate_text('other', 8)}"),
        (2, items[7][1]),
    ]
    result_df = flag_contaminated(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    assert set(row_multiset(result_df, "doc_id", "n_items", "item_id")) == {
        (1, 0, None),
        (2, 1, 7),
    }


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        *BENCHMARK_ITEMS,
        (None, "la " * 30),
        (7, "two words"),
        (8, None),
        (9, "?!"),
        (10, BENCHMARK_ITEMS[1][1]),
    ]
    contaminated = [
        (None, BENCHMARK_ITEMS[1][1].upper().replace(" ", ",\n")),
        *[(1, f"{generate_text('long', 20_000)} {BENCHMARK_ITEMS[0][1]}")] * 2,
        (2, "la " * 200),
    ]
    clean = [*make_edge_case_rows(), (3, "two words among other ones"), (4, "la " * 20)]
    docs_df = documents(spark, clean + contaminated)
    actual = row_multiset(drop_contaminated(docs_df, make_benchmark_df(spark, items)))
    assert actual == Counter(row for row in clean if row[1] != "Two Words")
    assert drop_contaminated(docs_df, make_benchmark_df(spark, [])).count() == len(
        clean + contaminated
    )


def test_job_flags_only_sample_documents_containing_benchmark_items(
    spark, sample_folder
):
    items = [
        text.casefold()
        for (text,) in read_sample_rows(sample_folder, "benchmark", ["text"])
    ]
    casefolded = [
        (doc_id, text.casefold()) for doc_id, text in read_sample_rows(sample_folder)
    ]
    expected_ids = sorted(
        doc_id for doc_id, text in casefolded if any(item in text for item in items)
    )
    flagged_df = jobs.benchmark_leaks(spark, sample_folder).filter("contaminated")
    assert expected_ids and values(flagged_df, "doc_id") == expected_ids


def test_flags_passages_of_long_benchmark_item(spark):
    words = generate_text("long item", 3_000).split()
    rows = [(n, " ".join(words[-count:])) for n, count in enumerate([3_000, 300, 100])]
    result_df = flag_contaminated(
        documents(spark, rows), make_benchmark_df(spark, [(5, " ".join(words))])
    )
    assert set(row_multiset(result_df, "doc_id", "n_items", "item_id")) == {
        (0, 1, 5),
        (1, 1, 5),
        (2, 0, None),
    }
