"""Tests for how each operator handles rows with null IDs. All text is synthetic."""

from collections import Counter

import pytest

from tallyfolio.functions.frames import create_small_frame
from tallyfolio.llm.decontamination import drop_contaminated, find_leaks
from tallyfolio.llm.embedding_dedup import find_embedding_groups
from tallyfolio.llm.line_dedup import drop_repeated_lines
from tallyfolio.llm.main_text import extract_main_text
from tallyfolio.llm.queries import build_packing_manifest
from tallyfolio.llm.secret_scan import find_secrets
from tallyfolio.llm.simhash import drop_near_duplicates, fingerprint
from tallyfolio.llm.token_store import read_token_store, write_token_store
from tallyfolio.llm.tokenizing import get_tokenizer_path
from tallyfolio.llm.url_filter import classify_urls
from tallyfolio.llm.url_rules import BLOCK, Rule
from tests.llm.support import generate_text


@pytest.fixture
def corpus(spark):
    return lambda *rows: create_small_frame(
        spark, list(rows), "doc_id long, text string"
    )


def count_rows(df, *columns: str) -> Counter:
    return Counter(map(tuple, df.selectExpr(*columns).collect()))


def test_token_store_orders_null_ids_last(spark, corpus, tmp_path):
    path = str(tmp_path / "store")
    text = generate_text(1, 20)
    input_df = corpus((None, text), (7, text), (None, text), (-2, None))
    write_token_store(input_df, path, get_tokenizer_path("word_bpe_49k.json"), end_id=1)
    stored_rows = read_token_store(spark, path).orderBy("start").collect()
    num_tokens = stored_rows[1].n_tokens
    assert [(row.doc_id, row.start) for row in stored_rows] == [
        (-2, 0),
        (7, 1),
        (None, 1 + num_tokens),
        (None, 1 + 2 * num_tokens),
    ]
    assert stored_rows[1].ids == stored_rows[2].ids == stored_rows[3].ids
    assert count_rows(read_token_store(spark, path, (0, 100)), "doc_id") == {(7,): 1}


def test_packing_preserves_all_tokens_for_null_ids(corpus):
    text = generate_text(2, 900)
    pieces = build_packing_manifest(corpus((None, text), (2**60 + 1, text))).collect()
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.doc_id] += piece.length
    assert token_counts == dict.fromkeys([None, 2**60 + 1], pieces[0].doc_tokens)


def test_simhash_keeps_exact_and_near_duplicates_with_null_ids(corpus):
    text = generate_text(3, 400)
    variants = (f"{text} {generate_text(seed, 2)}" for seed in range(1000))
    near_duplicate = next(
        variant
        for variant in variants
        if (
            fingerprint(variant.encode(), 3) ^ fingerprint(text.encode(), 3)
        ).bit_count()
        == 1
    )
    expected = [(None, text), (None, near_duplicate), (1, text)]
    assert count_rows(
        drop_near_duplicates(corpus(*expected, (2, text))), "doc_id", "text"
    ) == Counter(expected)


def test_line_dedup_excludes_null_id_rows_from_matching(corpus):
    line = generate_text(4, 12)
    unique_line = generate_text(5, 12)
    unchanged_rows = [(None, f"{line}\n{line}"), (1, line)]
    deduplicated_df = drop_repeated_lines(
        corpus(*unchanged_rows, (2, f"{line}\n{unique_line}")), rarity_bits=8
    )
    assert count_rows(deduplicated_df, "doc_id", "text") == Counter(
        [*unchanged_rows, (2, unique_line)]
    )


def test_decontamination_drops_null_id_rows_only_if_contaminated(spark, corpus):
    item = generate_text(6, 25)
    benchmark_df = create_small_frame(spark, [(9, item)], "item_id long, text string")
    clean_rows = [(None, generate_text(7, 80)), (None, None), (1, generate_text(8, 80))]
    input_df = corpus(*clean_rows, (None, f"{generate_text(9, 40)} {item}"))
    assert count_rows(
        find_leaks(input_df, benchmark_df), "doc_id", "item_id", "similarity"
    ) == {(None, 9, 1.0): 1}
    assert count_rows(
        drop_contaminated(input_df, benchmark_df), "doc_id", "text"
    ) == Counter(clean_rows)


def test_embeddings_with_null_ids_have_no_matches(spark):
    rows = [(None, [1.0, 2.0]), (None, [1.0, 2.01]), (4, [1.0, 2.0]), (5, [1.0, 2.02])]
    groups_df = find_embedding_groups(
        create_small_frame(spark, rows, "vec_id long, embedding array<double>")
    )
    assert count_rows(groups_df, "vec_id", "n_links", "component_id") == {
        (None, 0, None): 2,
        (4, 1, 4): 1,
        (5, 1, 4): 1,
    }


def test_secret_scan_text_extraction_and_url_filter_process_null_id_rows(spark, corpus):
    # The password is a dummy test value.
    assert count_rows(
        find_secrets(corpus((None, "password=made-up")), []), "doc_id", "size(spans)"
    ) == {(None, 1): 1}
    text = generate_text(10, 60)
    pages_df = create_small_frame(
        spark,
        [(None, "http://a.test/", f"<p>{text}</p>")],
        "page_id long, url string, html string",
    )
    assert count_rows(extract_main_text(pages_df), "page_id", "text") == {
        (None, text): 1
    }
    assert count_rows(
        classify_urls(pages_df, [Rule(BLOCK, "test", "/")]), "page_id", "verdict"
    ) == {(None, BLOCK): 1}
