"""Test unigram scores against a Python reference, and the maximum-entropy model on held-out text."""

import pickle
import zlib
from collections import Counter
from dataclasses import replace
from math import log10
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from reelworks.llm import queries
from reelworks.llm.language_model import Alphabet, LanguageModel
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    documents,
    lower,
    stored_rows,
    words,
)

BASE_SCORE_COLUMNS = ["doc_id", "n_tokens", "n_known", "base_score"]


def tokens(text: str | None) -> list[str | None]:
    return [*words(lower(text)), None]


def reference_base_scores(train_rows, rows):
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        freqs = [counts[token] for token in tokens(text)]
        yield doc_id, len(freqs), sum(map(bool, freqs)), sum(
            log10((count + 0.1) / smoothed_total) for count in freqs
        )


def test_counts_are_exact_for_edge_cases_and_non_broadcast_tokens(spark, as_if_large):
    train_rows = [*EDGE_CASE_ROWS, (1, f"{'x' * 5000} " * 50)]
    rows = [*train_rows, (2, "never seen, One")]
    scores = (
        LanguageModel.train(documents(spark, train_rows), max_common=100)
        .score(documents(spark, rows))
        .toArrow()
    )
    assert_rows_equal(
        scores.select(BASE_SCORE_COLUMNS), reference_base_scores(train_rows, rows)
    )
    assert all(-1e7 < score < 0 for score in scores["score"].to_pylist())


def test_model_learns_bigrams_and_skip_grams(spark):
    rng, vocab = Random(0), VOCABULARY[:40]

    def generate_sentence(order=(0, 1, 2, 3)) -> str:
        first_word_ids = rng.choices(range(10), k=50)
        phrases = [
            (vocab[n], vocab[10 + n], rng.choice(vocab[30:]), vocab[20 + n])
            for n in first_word_ids
        ]
        return " ".join(phrase[i] for phrase in phrases for i in order)

    model = LanguageModel.train(
        documents(spark, [(doc_id, generate_sentence()) for doc_id in range(200)])
    )
    test_texts = [
        generate_sentence(),
        generate_sentence((3, 1, 0, 2)),
        *(f"{vocab[1]} {vocab[11]} {vocab[30]} {vocab[n]}" for n in (21, 22)),
    ]
    ordered, permuted, correct, incorrect = sorted(
        model.score(documents(spark, enumerate(test_texts))).collect()
    )
    assert permuted.score < permuted.base_score
    # Half the words are drawn uniformly from ten options regardless of context, which caps a normalized model's score.
    assert 0.5 * ordered.base_score < ordered.score < -100
    assert correct.score > incorrect.score + 1


def test_model_outperforms_unigram_baseline_on_held_out_sample(spark, data_dir):
    rows = stored_rows(f"{data_dir}/sf0.01", "documents", "doc_id", "text")
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 10]
    scores = queries.language_scores(spark, f"{data_dir}/sf0.01").toArrow()
    assert_rows_equal(
        scores.select(BASE_SCORE_COLUMNS), reference_base_scores(train_rows, rows)
    )
    held_out = scores.filter(scores["held_out"]).to_pydict()
    assert len(held_out["score"]) == len(rows) - len(train_rows)
    assert set(held_out["train_tokens"]) == {
        sum(len(tokens(text)) for _, text in train_rows)
    }
    assert sum(held_out["score"]) - sum(held_out["base_score"]) > 0.15 * sum(
        held_out["n_tokens"]
    )


def test_model_trained_on_empty_input_has_no_known_tokens(spark, no_documents):
    model = LanguageModel.train(no_documents)
    rows = [(1, "some words"), (2, None)]
    assert model.score(no_documents).collect() == []
    assert_rows_equal(
        model.score(documents(spark, rows)).select(BASE_SCORE_COLUMNS),
        reference_base_scores([], rows),
    )


def test_lookup_distinguishes_shared_prefix_words_without_rehashing_vocabulary(
    monkeypatch,
):
    prefixed_words = [
        f"{'x' * size}{suffix}" for size in range(30) for suffix in ("\0", "a", "é")
    ]
    counts = {
        word: i + 1
        for i, word in enumerate([*prefixed_words[::2], *map(str, range(5000))])
    }
    alphabet = Alphabet.of(
        pa.table({"token": list(counts), "count": list(counts.values())}), 1
    )
    query_words = [*prefixed_words, *map(str, range(9000))]
    index_in_spy = Mock(wraps=pc.index_in)
    monkeypatch.setattr(pc, "index_in", index_in_spy)
    assert alphabet.look_up(pa.array(query_words))[1].tolist() == [
        counts.get(word, -1) for word in query_words
    ]
    assert (
        sum(len(call.args[1]) for call in index_in_spy.call_args_list)
        < len(counts) / 10
    )
    assert alphabet.look_up(pa.array([], pa.string()))[1].tolist() == []
