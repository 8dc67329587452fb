"""Tokenizer, language, benchmark, near-duplicate and shard operators.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pagetide.llm import (
    decontamination,
    language,
    near_duplicates,
    piece_codec,
    pieces,
    shards,
    token_counts,
)

ALPHABETS = ["etaoinshr dlu", "abcXYZ  \n\té中①😀0123456789.,!?-_\"'<>/=()ß▁"]


def words(n: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_texts() -> list[str]:
    pick = random.Random(7)
    texts = ["", " ", "a", " a", "a ", "   a  b   ", "\x00a", "</s> <s>", "▁a▁▁b",
             "a\n\n  \n b", "a" * 4000, " " * 300 + "x" + " " * 77, "ab" * 2000 + " the" * 500]
    texts += [" " * i + "x" + " " * j for i in range(20) for j in range(20)]
    texts += ["".join(pick.choices(a, k=pick.randint(1, 80)))
              for a in ALPHABETS for _ in range(3000)]
    return texts


def test_codec_equals_the_library(odd_texts):
    codec = piece_codec.Codec(pieces.model_bytes())
    library = codec.known.library
    for text, ids in zip(odd_texts, library.encode(odd_texts)):
        assert codec.encode(text) == ids
        assert codec.decode(ids) == library.decode(ids)


def test_decoding_any_ids_of_pieces_equals_the_library():
    codec = piece_codec.Codec(pieces.model_bytes())
    pick = random.Random(3)
    for _ in range(2000):
        ids = pick.choices([*codec.known.byte_ids, *range(259, 400)], k=12)
        assert codec.decode(ids) == codec.known.library.decode(ids)


def test_words_of_many_texts_are_encoded_once(monkeypatch):
    codec = piece_codec.Codec(pieces.model_bytes())
    library, plain, encoded = codec.known.library, codec._encode_unit, []
    monkeypatch.setattr(piece_codec, "MAX_WORDS", 500)
    monkeypatch.setattr(codec, "_encode_unit", lambda u: encoded.append(u) or plain(u))
    texts = ["x" * 100, "", *(" ".join(words(300, seed)) for seed in range(10))] * 2
    assert codec.encode_all(texts).to_pylist() == library.encode(texts)
    assert len(encoded) == len(set(encoded)) > len(codec.units) == 500
    encoded.clear()
    assert codec.encode_all(texts[1:3]).to_pylist() == library.encode(texts[1:3])
    assert not encoded
    assert codec.encode_all(texts[::-1]).to_pylist() == library.encode(texts[::-1])


def test_large_texts_keep_their_ids(spark):
    texts = [None, "a bc " * 300_000, "", "d  e" * 300_000, "f", "gh " * 900_000, "i"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    library = pieces.vocabulary(pieces.model_bytes()).library
    found = {r.doc_id: r.ids for r in piece_codec.encode_documents(docs).collect()}
    assert found == {i: library.encode(t or "") for i, t in enumerate(texts)}


def test_token_counts_equal_the_library(odd_texts):
    counter = token_counts.Counter(pieces.model_bytes())
    library = pieces.vocabulary(pieces.model_bytes()).library
    assert [counter.count(t) for t in odd_texts] == [len(i) for i in library.encode(odd_texts)]


def test_tokenizer_jobs_handle_null_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, None, 5), (None, "a b", 5), (2, "", 5), (2, "", 5)],
                                 "doc_id long, text string, n_tokens int")
    assert Counter(map(tuple, token_counts.count_tokens(docs).collect())) == Counter(
        [(1, 0, 0, False), (None, 3, 2, False), (2, 0, 0, False), (2, 0, 0, False)])
    encoded = piece_codec.encode_documents(docs).select("doc_id", F.size("ids"), "decoded")
    assert Counter(map(tuple, encoded.collect())) == Counter(
        [(1, 0, ""), (None, 2, "a b"), (2, 0, ""), (2, 0, "")])


def test_languages_are_told_apart_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held_out = language.in_holdout(F.col("doc_id"))
    profiles = language.learn_profiles(docs.where(~held_out))
    found = language.identify_languages(docs.where(held_out), profiles).join(docs, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.98 * found.count()


def test_language_of_texts_without_letters_and_unknown_scripts(spark):
    profiles = language.learn_profiles(spark.createDataFrame(
        [("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "en"),
         ("x", None)],
        "text string, lang string"))
    docs = spark.createDataFrame([(1, None), (2, "12 !?"), (3, "the dog"), (4, "日本語"),
                                  (5, "")],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in language.identify_languages(docs, profiles).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 5)] == ["und", "und", "en", "und"]
    assert found[4].score == 0 and all(0 <= r.score <= 1 for r in found.values())
    kept = language.keep_identified(docs.withColumn("score", F.lit("x")), profiles)
    assert [tuple(r) for r in kept.collect()] == [(3, "the dog", "x")]


def frequent_grams(texts: list[str]) -> list[str]:
    """The 400 most frequent runs of one to three letters or word borders."""
    counts: Counter = Counter()
    for text in texts:
        marked = re.sub("\x01+", "\x01", "\x01" + "".join(
            c if c.isalpha() else "\x01" for c in text.lower()) + "\x01")
        counts.update(marked[i:i + n] for n in (1, 2, 3) for i in range(len(marked) - n + 1)
                      if marked != "\x01" and marked[i:i + n] != "\x01")
    return sorted(counts, key=lambda g: (-counts[g], len(g), g))[:400]


def test_languages_equal_brute_force_distances(spark):
    pick = random.Random(5)
    letters = {"aa": "abcdefgh", "bb": "defghijklé", "cc": "жзиклмabc"}
    made = [(lang, "".join(pick.choices(own + " .", k=pick.randint(1, 900))))
            for lang, own in letters.items() for _ in range(12)]
    made += [("cc", "long " * 60_000), *made[:3]]
    profiles = {lang: frequent_grams([t for of, t in made if of == lang]) for lang in letters}
    learned = language.learn_profiles(spark.createDataFrame(made, "lang string, text string"))

    texts = [t for _, t in made] + ["", "?!", "a", "éé жз", "\U0001d400 b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in language.identify_languages(docs, learned).collect():
        top = frequent_grams([texts[row.doc_id]])
        away = {lang: sum(abs(own.index(g) - i) if g in own else 400 for i, g in enumerate(top))
                for lang, own in profiles.items()}
        best = min(sorted(away), key=away.get) if top else "und"
        assert row.lang_pred == best
        assert row.score == pytest.approx(1 - away[best] / (400 * len(top)) if top else 0)


def fewest_edits(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_edited_passages_are_found_as_by_full_edit_distance():
    pick = random.Random(5)
    items = [(i, " ".join(words(pick.randint(8, 40), i))) for i in range(30)]
    searcher = decontamination.Searcher(items, decontamination.ERROR_RATE)
    for _ in range(150):
        number, item = pick.choice(items)
        edited = list(item)
        for _ in range(pick.randint(0, len(item) // 9)):
            at = pick.randrange(len(edited))
            edited[at:at + pick.randint(0, 1)] = pick.choice(["", "x", " "])
        text = f"{' '.join(words(30, pick.random()))} {''.join(edited)} {' '.join(words(9, 1))}"
        fewest = fewest_edits(item, text)
        found = [hit for hit in searcher.search(text) if hit[0] == number]
        assert bool(found) == (fewest <= int(len(item) * decontamination.ERROR_RATE))
        if found:
            _, start, end, edits = found[0]
            assert edits == fewest and fewest_edits(item, text[start:end]) == edits


def test_contaminated_documents(spark, monkeypatch):
    items = [(1, " ".join(words(20, 1))), (2, " ".join(words(20, 2))), (3, None), (4, " "),
             (None, " ".join(words(20, 5)))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    clean = " ".join(words(300, 3))
    docs = spark.createDataFrame(
        [(1, clean), (2, f"İ {clean} {items[0][1].upper()}!"), (3, None), (4, ""),
         (5, items[1][1].replace(" ", "\n")), (None, items[1][1]), (6, clean + items[4][1])],
        "doc_id long, text string").withColumn("edits", F.lit("x"))
    for block_chars in (decontamination.BLOCK_CHARS, 10):
        monkeypatch.setattr(decontamination.item_blocks, "__defaults__",
                            (decontamination.ERROR_RATE, block_chars))
        found = decontamination.find_benchmark_passages(docs, benchmark)
        assert Counter((r.doc_id, r.item_id, r.edits) for r in found.collect()) == Counter(
            [(2, 1, 0), (5, 2, 0), (None, 2, 0), (6, None, 0)])
        kept = decontamination.drop_contaminated(docs, benchmark)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_short_items_are_whole_words_and_drop_no_document(spark):
    benchmark = spark.createDataFrame([("q1", "yes"), ("q2", "42"), ("q3", " ".join(words(9, 4)))],
                                      "item_id string, text string")
    texts = {"a": "I saw it yesterday in room 1420", "b": "Yes, 42 or yes",
             "c": f"{' '.join(words(9, 4))} and {' '.join(words(9, 4))}"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    found = decontamination.find_benchmark_passages(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, texts[r.doc_id][r.start:r.end]) for r in found) == [
        ("b", "q1", "Yes"), ("b", "q1", "yes"), ("b", "q2", "42"),
        *[("c", "q3", " ".join(words(9, 4)))] * 2]
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == ["a", "b"]


def test_texts_in_unknown_languages_score_below_labelled_ones(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    profiles = language.learn_profiles(docs)
    least = 0.9 * language.lowest_score(docs, profiles)
    strange = spark.createDataFrame([(1, " ".join(words(200, 8))), (2, "zqx " * 50)],
                                    "doc_id long, text string")
    assert language.keep_identified(strange, profiles, least).count() == 0
    labelled = docs.where("lang is not null")
    assert language.keep_identified(labelled, profiles, least).count() >= 0.99 * labelled.count()


def test_the_lowest_score_is_that_of_all_labelled_documents(spark):
    usual = "the cat sat on the mat and looked at the rain"
    short = ["the cat", "rain on", "the rain", "on the mat"]
    docs = spark.range(60_000).select(F.lit("en").alias("lang"), F.coalesce(
        F.get(F.array(*map(F.lit, short)), F.col("id").cast("int")), F.lit(usual)).alias("text"))
    profiles = language.learn_profiles(docs)
    told = language.Identifier(profiles)
    assert language.lowest_score(docs, profiles) == min(
        told.identify(text)[1] for text in [usual, *short])


def test_documents_like_labelled_ones_stay(spark, sf001):
    docs = (spark.read.parquet(os.path.join(sf001, "documents.parquet"))
            .select("doc_id", "text", "lang"))
    strange = spark.createDataFrame(
        [(-1, " ".join(words(200, 8)), None), (-2, "zqx " * 50, "en"), (-2, "zqx " * 50, None),
         (-3, None, "en"), (-4, "12 + 3", "en"), (-5, "", None)], docs.schema)
    labelled = F.col("doc_id") >= 0
    profiles = language.learn_profiles(docs)
    kept = language.keep_like_labelled(docs.union(strange), labelled, profiles)
    least = 0.9 * language.lowest_score(docs, profiles)
    expected = language.keep_identified(docs.union(strange), profiles, least)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(
        r.doc_id for r in expected.collect())
    assert kept.where(~labelled).isEmpty()
    assert language.keep_like_labelled(strange, labelled, {}).count() == strange.count()


def brute_force(rows: list[tuple], threshold: float = 0.8) -> Counter:
    """``doc_id, class_id, n_links`` by comparing all pairs."""
    sets = []
    for _, text in rows:
        w = re.split(r"\s+", text.strip()) if text and text.strip() else []
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = defaultdict(set)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= threshold * len(a | b):
                links[i].add(j)
                links[j].add(i)
    out = Counter()
    for i, (doc_id, _) in enumerate(rows):
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        names = [rows[k][0] for k in reached if rows[k][0] is not None]
        out[doc_id, min(names, default=None) if sets[i] else None, len(links[i])] += 1
    return out


@pytest.fixture(scope="module")
def copies() -> list[tuple]:
    """Groups of exact and edited copies, one of them large, and odd rows."""
    pick = random.Random(11)
    rows: list[tuple] = [(None, "one two"), (1, "one two"), (2, None), (3, ""), (4, " \n"),
                         (5, "one")]
    for group, size in enumerate([1, 2, 3, 8, 260] * 2):
        base = words(120, 100 + group)
        for k in range(size):
            text = base.copy()
            for _ in range(0 if k % 4 == 0 else pick.randint(1, 3)):
                text[pick.randrange(len(text))] = "changed" + str(pick.randrange(5))
            rows.append((1000 * (group + 1) + k, " ".join(text)))
    return rows + [rows[-1]]


def test_near_duplicates_equal_brute_force(spark, copies, monkeypatch):
    docs = spark.createDataFrame(copies, "doc_id long, text string").withColumn("class", F.lit(1))
    expected = brute_force(copies)
    assert Counter(map(tuple, near_duplicates.join_similar(docs).collect())) == expected
    monkeypatch.setattr(near_duplicates, "BLOCK", 50)
    assert Counter(map(tuple, near_duplicates.join_similar(docs).collect())) == expected


def test_prefixes_shorten_until_the_recall_is_reached(spark, copies):
    assert near_duplicates.prefix_lengths(0.8) == [10, 7, 5]
    assert near_duplicates.prefix_lengths(0.99) == [10]
    assert near_duplicates.prefix_lengths(0.3)[-1] == 1
    few = [row for row in copies if row[0] is None or row[0] < 5000]
    docs = spark.createDataFrame(few, "doc_id long, text string")
    found = Counter(map(tuple, near_duplicates.join_similar(docs, 0.6).collect()))
    assert found == brute_force(few, 0.6)


def test_long_texts_meet_in_smaller_blocks(spark, copies, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 5000)
    docs = spark.createDataFrame(copies, "doc_id long, text string")
    found = Counter(map(tuple, near_duplicates.join_similar(docs).collect()))
    assert found == brute_force(copies)


def test_one_document_of_each_group_stays(spark, copies):
    docs = spark.createDataFrame(copies, "doc_id long, text string").withColumn("row", F.lit("x"))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    classes = {class_id for _, class_id, _ in brute_force(copies) if class_id is not None}
    assert kept.count() == len(classes) + 3  # the texts without words all stay


def test_shards_are_even_whole_and_numbered(spark):
    pick = random.Random(2)
    texts = [None, "", "", *(" ".join(words(pick.randint(1, 400), i)) for i in range(800))]
    texts += ["the same text" * 40] * 150 + [" ".join(words(9000, 1))]
    docs = spark.createDataFrame([(i or None, t, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, shard int")
    rows = shards.assign_shards(docs, 8).join(docs.select("doc_id", "text"), "doc_id").collect()
    assert len(rows) == len(texts) - 1
    bytes_of, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in shards.assign_shards(docs, 8).collect():
        bytes_of[r.shard] += r.size
        slots[r.shard].append(r.slot)
    for r in rows:
        homes[r.text or ""].add(r.shard)
    assert max(bytes_of.values()) - min(bytes_of.values()) <= 0.01 * sum(bytes_of.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_a_group_larger_than_a_shard_is_divided(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") < 3000, "copy").otherwise(F.col("id").cast("string")).alias("text"))
    sizes = [r[1] for r in shards.assign_shards(docs, 8).groupBy("shard").sum("size").collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 0.1 * sum(sizes) / 8


def test_best_fit_equals_looking_at_every_bin():
    pick = random.Random(9)
    for _ in range(200):
        sizes = [pick.randint(1, 60) for _ in range(pick.randint(0, 80))]
        room: list[int] = []
        expected = [0] * len(sizes)
        for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
            fitting = [b for b in range(len(room)) if room[b] >= sizes[i]]
            if not fitting:
                room.append(100)
            expected[i] = min(fitting, key=lambda b: room[b], default=len(room) - 1)
            room[expected[i]] -= sizes[i]
        assert shards.best_fit(sizes, 100) == expected


def test_best_fit_prefers_the_fullest_bin():
    assert shards.best_fit([5, 4, 3, 2, 1], 6) == [0, 1, 2, 1, 0]
    assert shards.best_fit([], 6) == []


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert language.learn_profiles(empty) == {}
    for result in [token_counts.count_tokens(empty), piece_codec.encode_documents(empty),
                   language.identify_languages(empty, {}), shards.assign_shards(empty),
                   near_duplicates.join_similar(empty), near_duplicates.drop_near_duplicates(empty),
                   decontamination.find_benchmark_passages(empty, benchmark),
                   decontamination.drop_contaminated(empty, benchmark)]:
        assert result.count() == 0
