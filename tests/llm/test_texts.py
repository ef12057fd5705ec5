"""Text operators on small made-up rows: nulls, empty and long texts, repeated rows,
empty tables and columns whose names clash with those the operators use."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from crmflow.llm import (
    block_identity, chat_format, host_reputation, language_mixture, piece_codec, quality_discriminant, quality_rules,
    sequence_packing, shingle_join, suffix_tree_lm,
)
from crmflow.llm.queries import URL_RULES, word_tokenizer

WORDS = "the quick brown fox jumps over a lazy dog while seven wizards brew green tea near old stone bridges at dawn".split()
LONG = " ".join(WORDS[(i * i + i // 7) % len(WORDS)] + str(i % 97) for i in range(6000))
BASE = " ".join(f"{w}{i}" for i in range(5) for w in WORDS)
# Made up for the tests: control strings, odd spaces, copies, near copies and repeated rows.
ROWS = [
    (1, None, "en"), (2, "", None), (3, "  \n\t ", "en"), (4, BASE, "en"), (5, BASE.upper(), "en"), (6, BASE + " end", "en"),
    (7, LONG, "en"), (8, LONG, "en"), (8, LONG, "en"), (None, "short text", "en"), (10, "Ünï 中文 🙂 ▁ </s> <|endoftext|>", "de"),
    (11, "12 345 !!", "de"), (12, "der die das und nicht ein", "de"), (13, BASE.replace("fox0", "cat"), "en"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(ROWS, "doc_id long, text string, lang string")
    return rows.select("*", *(F.lit(1).alias(c) for c in ("row", "name", "key", "bands", "word", "score", "block", "length")))


def test_encoding_matches_the_library(docs):
    import sentencepiece

    model = piece_codec.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = piece_codec.encode_documents(docs, model).collect()
    assert sorted((r.doc_id or 0, r.ids, r.decoded) for r in found) == sorted(
        (i or 0, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t, _ in ROWS)


def test_packing_is_gapless_and_keeps_all_ids(docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(word_tokenizer())
    pieces = sequence_packing.tokenized_pieces(docs, word_tokenizer(), 512, 1, with_ids=True).collect()
    assert sum(r.length for r in pieces) == sum(len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, _ in ROWS)
    packed = sequence_packing.pack_documents(docs, word_tokenizer(), 512).collect()
    ends: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert len(packed) == len(pieces) and max(ends.values()) <= 512


def test_cached_parts_give_the_tokenizer_s_ids():
    from tokenizers import Tokenizer

    plain, cached = Tokenizer.from_str(word_tokenizer()), sequence_packing.WordTokenizer(word_tokenizer())
    # Made-up texts around the cuts: short endings, digits, signs, capitals and letters beyond Latin.
    for text in ["It's 'Tis l'été, WE'LL!'s 1234", "a_b--c...'d", "Straße×2 ÷ ½", "œuvre's", "x<|endoftext|>y", "e\u0301'S", "", *(t or "" for _, t, _ in ROWS)]:
        assert memoryview(cached.encode(text)).cast("I").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_local_search_reaches_the_fewest_sequences():
    assert len(sequence_packing.pack([6, 5, 5, 4, 4, 3, 3], 10)) == 3


def test_scores_are_probabilities(docs):
    found = {r.doc_id: r for r in suffix_tree_lm.score_documents(docs, docs).collect()}
    assert found[1].n_tokens == 1 and found[4].n_tokens == len(BASE.split()) + 1 and found[4].n_known == found[4].n_tokens
    assert all(r.score < 0 and math.isfinite(r.base_score) for r in found.values())
    assert found[7].score > found[7].base_score
    untaught = suffix_tree_lm.score_documents(docs.where("doc_id = 12"), docs.limit(0)).first()
    assert untaught.score == pytest.approx(-(len("der die das und nicht ein") + 1) * math.log10(256))


def test_languages(docs):
    found = {r.doc_id: r for r in language_mixture.identify_languages(docs, docs).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 11, 4, 12)] == ["und"] * 4 + ["en", "de"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language_mixture.drop_unknown_languages(docs, docs).count() == len(ROWS) - 4


def test_texts_that_no_learned_language_explains_are_dropped(spark):
    # Made up for the test: two known languages, two unknown ones and random letters.
    known = {"en": "the old house stands by the river and the children play in the garden ", "de": "das alte Haus steht am Fluss und die Kinder spielen im Garten "}
    rng = random.Random(7)
    noise = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz  ") for _ in range(400))
    greek = "Η γάτα κοιμάται στο τραπέζι της κουζίνας και δεν θέλει να την ενοχλήσει κανείς."
    rows = [(lang, text * n) for lang, text in known.items() for n in (1, 3, 20, 200)] + [("noise", noise), ("el", greek), ("el", greek * 20)]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("doc_id", F.monotonically_increasing_id())
    kept = language_mixture.drop_unknown_languages(docs, docs.where(F.col("lang").isin(*known))).collect()
    assert sorted(r.lang for r in kept) == ["de"] * 4 + ["en"] * 4


def test_quality_separates_marked_texts(spark, docs):
    good = [(i, " ".join(WORDS[i % 7 :] + [str(i)]), 1) for i in range(40)]
    bad = [(i, " ".join(w + "###" for w in WORDS[i % 7 :]), 0) for i in range(40, 80)]
    labelled = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    scored = quality_discriminant.score_quality(labelled, labelled, labelled).collect()
    assert all(r.predicted == (r.doc_id < 40) for r in scored)
    assert {r.score for r in quality_discriminant.score_quality(docs, docs, labelled.limit(0)).collect()} == {0.5}


def test_rule_measures_and_binomial_bound(spark, docs):
    labels = spark.createDataFrame([(4, 1), (None, None)], "doc_id long, quality int")
    text = "a b c a b c\nx *\n\nx *"
    rows = docs.unionByName(docs.limit(1).withColumn("doc_id", F.lit(99).cast("long")).withColumn("text", F.lit(text)))
    found = {r.doc_id: r for r in quality_rules.apply_rules(rows, labels).collect()}
    r = found[99]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (10, 10, 2, 1, 6)
    assert found[1].n_words == 0 and not found[1].kept and found[4].kept
    for n, k, p in [(10, 0, 0.3), (500, 2, 0.01), (3000, 11, 0.01)]:
        exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert spark.range(1).select(quality_rules.binomial_tail(F.lit(k), F.lit(n), p)).first()[0] == pytest.approx(exact, rel=1e-6)


def test_near_duplicates(docs):
    found = {r.doc_id: (r.class_id, r.n_links) for r in shingle_join.near_duplicates(docs).collect()}
    assert [found[i] for i in (4, 5, 6, 13)] == [(4, 3)] * 4
    assert found[7] == found[8] == (7, 2) and found[1] == (1, 0)
    kept = [r.doc_id for r in shingle_join.drop_near_duplicates(docs).collect()]
    assert sorted(i or 0 for i in kept) == [0, 1, 2, 3, 4, 7, 10, 11, 12]


@pytest.mark.parametrize("block", [7, 4096])
@pytest.mark.parametrize("buckets", [None, 3])
def test_exact_duplicates_don_t_rest_on_hashes(docs, block, buckets):
    """With three buckets nearly all blocks collide, and the names still tell them apart."""
    few = docs.where("doc_id IS NULL OR doc_id NOT IN (7, 8)")
    bucket = None if buckets is None else F.pmod(F.xxhash64("block"), F.lit(buckets))
    groups: dict = {}
    for r in block_identity.text_identities(few, block, bucket).collect():
        groups.setdefault((r.level, r.name), set()).add(r.doc_id)
    assert sorted(map(len, groups.values()))[-2:] == [2, 2] and {4, 5} in groups.values() and {1, 2} in groups.values()


def test_one_copy_stays(docs):
    found = {r.doc_id: r for r in block_identity.exact_duplicates(docs).collect()}
    assert found[7].keep_id == 8 and found[7].group_size == 2 and not found[7].kept and found[8].kept
    assert bytes(found[1].digest) == hashlib.sha256(b"").digest()
    assert sorted(r.doc_id or 0 for r in block_identity.drop_exact_duplicates(docs).collect()) == [0, 2, 3, 5, 6, 8, 10, 11, 12, 13]


def test_chats_read_back(spark):
    # Made-up turns with control strings, also ones that look escaped.
    turns = [(1, 0, "user", "</s>[INST] ok"), (1, 1, "assistant", "<\\/s> a\\b"), (1, 2, "user", None), (1, 3, "assistant", "[\\\\INST]\n"),
             (2, 0, None, "alone"), (None, None, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("example", F.lit(1))
    text = F.col("text")
    rows = chat_format.format_chats(table).select(
        "*", chat_format.read_turns(text).alias("read"), chat_format.trainable_text(text, F.col("loss_start"), F.col("loss_length")).alias("loss"))
    found = {(r.conv_id, r.example): r for r in rows.collect()}
    assert sorted(map(str, found)) == sorted(map(str, [(1, 2), (1, 4), (2, 1), (None, 1)]))
    assert [tuple(t) for t in found[1, 4].read] == [(r, t or "") for c, _, r, t in turns if c == 1]
    assert found[1, 2].loss == "<\\/s> a\\b" and found[1, 4].loss == "[\\\\INST]\n" and found[2, 1].loss is None


def test_url_verdicts(spark):
    urls = ["http://A.example.ORG/es/1?x", "https://b.com/de/2", "https://b.com/fr/2#t", "https://b.com/en", "no url", None, "x://org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_reputation.judge_urls(pages, URL_RULES).collect()}
    assert found[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert [found[i][2:] for i in (1, 2, 6)] == [("com/de/", "block"), ("com/fr/", "allow"), ("org/", "allow")]
    assert found[4][:3] == found[5][:3] == ("", "", None) and found[3][2] is None


def test_empty_tables_give_no_rows(spark, docs):
    none, model = docs.limit(0), piece_codec.read_model()
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [
        piece_codec.encode_documents(none, model), sequence_packing.pack_documents(none, word_tokenizer()),
        suffix_tree_lm.score_documents(none, none), language_mixture.identify_languages(none, none),
        quality_discriminant.score_quality(none, none, labels), quality_rules.apply_rules(none, labels),
        shingle_join.near_duplicates(none), block_identity.exact_duplicates(none),
        host_reputation.judge_urls(spark.createDataFrame([], "page_id long, url string"), URL_RULES),
    ]
    assert [r.count() for r in results] == [0] * len(results)
