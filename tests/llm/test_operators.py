"""The corpus operators on small rows, against plain Python versions of what they compute."""

import random
import re

import numpy as np
import pytest
import tiktoken

from parcelkit.llm import (
    bpe, extraction, language, mixing, near_duplicates, outliers, sharding, shingles, token_counts, top_k, toxicity,
)
from parcelkit.llm.pieces import PieceTable
from parcelkit.llm.vocabulary import SPLIT_PATTERN, read_pieces, read_ranks, tokenizer_file

COLUMNS = "doc_id long, text string, lang string, source string, extra string"


def words(rng, count):
    return " ".join(rng.choice("alpha beta gamma delta river stone cloud paper green ninth".split()) + str(rng.randrange(40))
                    for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with copies, near copies, nulls, repeated rows and one very long text."""
    rng = random.Random(4)
    base = words(rng, 120)
    edited = base.replace(base.split()[60], "changed", 1)
    texts = [base, base.upper(), edited, words(rng, 90), "", None, " \n\t", "two words", "Two  words", words(rng, 9000)]
    found = [(i, text, "en" if i % 2 else None, "a" if i < 6 else None, "x") for i, text in enumerate(texts)]
    return found + [found[0]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


def shingle_set(text):
    found = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {row[0]: shingle_set(row[1]) for row in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.group_near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {tuple(row) for row in found} == {(i, len(sets[i]), group[i]) for i in sets}


def test_one_document_of_each_group_stays(docs):
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [0, 3, 4, 5, 6, 7, 9]


def test_block_keys_meet_for_every_linked_pair():
    rng = np.random.default_rng(2)
    for size in [5, 9, 23, 100, 101, 640, 3000]:
        one = rng.integers(0, 2**54, size, dtype=np.uint64)
        other = one.copy()
        changed = size // 9  # the most that can be replaced at a similarity of 0.8
        other[:changed] = rng.integers(0, 2**54, changed, dtype=np.uint64)
        rows, keys = near_duplicates.block_keys(np.repeat([0, 1], size), np.concatenate([one, other]), np.array([size, size]))
        assert not changed or set(keys[rows == 0]) & set(keys[rows == 1])


def test_sets_with_nothing_in_common_share_no_block_key():
    rng = np.random.default_rng(5)
    for size in (12, 61, 340, 1100):  # the largest smaller sets of a band have the fewest blocks to spare
        hashes = rng.integers(0, 1 << 54, 400 * size, np.uint64)
        rows, keys = near_duplicates.block_keys(np.repeat(np.arange(400), size), hashes, np.full(400, size))
        assert len(np.unique(rows)) == 400
        assert len(keys) - len(np.unique(keys)) <= 4


def test_sketches_never_differ_more_than_sets():
    rng = np.random.default_rng(3)
    for size, changed in [(1, 0), (7, 1), (250, 30), (257, 40), (5000, 700)]:
        one = rng.integers(0, 2**54, size, dtype=np.uint64)
        other = np.concatenate([one[changed:], rng.integers(0, 2**54, changed, dtype=np.uint64)])
        sketches, starts = shingles.parity_sketches(np.repeat([0, 1], size), np.concatenate([one, other]), np.array([size, size]))
        pair = [sketches[starts[k]:starts[k + 1]] for k in (0, 1)]
        whole = int(np.bitwise_count((pair[0] ^ pair[1]).view(np.uint64)).sum())
        folded = [np.bitwise_xor.reduce(words.reshape(-1, shingles.LEAST_WORDS)) for words in pair]
        short = int(np.bitwise_count((folded[0] ^ folded[1]).view(np.uint64)).sum())
        assert short <= whole <= 2 * changed
        assert whole > changed or not changed


def test_tree_encoding_equals_plain_encoding(docs, rows, monkeypatch):
    content = open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb").read()
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(content), special_tokens={})
    coded = bpe.decode_texts(bpe.encode_texts(docs, content), content).collect()
    texts = {row[0]: row[1] or "" for row in rows}
    for row in coded:
        assert np.frombuffer(row["ids"], "<u4").tolist() == plain.encode_ordinary(texts[row["doc_id"]])
        assert bytes(row["decoded"]).decode() == texts[row["doc_id"]]
    for name, size in (("LEAF_CHARS", 8), ("LEAF_BYTES", 4), ("LEAF_TOKENS", 3)):
        monkeypatch.setattr(bpe, name, size)
    codec, rng = bpe.TreeCodec(read_ranks(content)), random.Random(1)
    parts = ["the", "'ll", "'", "l", "s", " ", "  ", "\n", "é", "中", "12", "!!", "aa", "ing", "\x1c"]
    for _ in range(2000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(50)))
        tokens = codec.encode(text)
        assert tokens.tolist() == plain.encode_ordinary(text)
        assert codec.decode(tokens) == text.encode()


def test_token_counts_equal_best_segmentation():
    scores = token_counts.zipf_scores(["▁", "a", "b", "ab", "▁a", "ba", "bab"])
    counter = token_counts.TokenCounter(scores)

    def best(word):
        ends = [(0.0, 0, 0)]
        for end in range(1, len(word) + 1):
            options = [(ends[start][0] + scores[word[start:end]], start, ends[start][2] + 1)
                       for start in range(end) if word[start:end] in scores]
            size = len(word[end - 1].encode())
            ends.append(max(options or [(ends[-1][0] + size * token_counts.BYTE_SCORE, end - 1, ends[-1][2] + size)]))
        return ends[-1][2]

    rng = random.Random(3)
    tried = ["".join(rng.choice("abé") for _ in range(rng.randrange(12))) for _ in range(300)]
    assert counter.count(["▁" + word for word in tried]).tolist() == [best("▁" + word) for word in tried]


def test_token_counts_cover_case_and_white_space(spark):
    pieces = read_pieces(tokenizer_file("piece_bpe_32k.model"))
    scores = token_counts.zipf_scores(pieces)

    def best(text):
        text = "▁" + text.replace(" ", "▁")
        ends = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            size = len(text[end - 1].encode())
            options = [(ends[start][0] + scores[text[start:end]], ends[start][1] + 1)
                       for start in range(max(0, end - 16), end) if text[start:end] in scores]
            if text[end - 1] not in scores:
                options.append((ends[-1][0] + size * token_counts.BYTE_SCORE, ends[-1][1] + size))
            ends.append(max(options, key=lambda option: option[0]))
        return ends[-1][1]

    # made-up texts, some with odd white space and zeros
    texts = ["THE ANNUAL REPORT WAS PUBLISHED", "the annual report was published", "def f(x):\n\n\tif x:\r\n        return  X  \n",
             " ", "a\0b \0\0 a\0", "a", "Straße \u3000 中文 ①"]
    rows = [(i, text) for i, text in enumerate([*texts, "", None])]
    found = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), pieces).collect()
    assert {row["doc_id"]: row["n_tokens"] for row in found} == dict(enumerate([*map(best, texts), 0, 0]))
    assert {row["doc_id"]: row["n_words"] for row in found} == {i: len((text or "").split()) for i, text in rows}


def test_language_scores_sum_all_segmentations():
    model = language.fit_languages([("ab ab aab", "x"), ("bb ba bba", "y")], ["a", "b", "ab", "▁a", "▁b"])
    pieces = ["a", "b", "ab", "▁a", "▁b"]

    def total(word, column):
        sums = [1.0]
        for end in range(1, len(word) + 1):
            sums.append(sum(sums[start] * model.chances[pieces.index(piece) if piece in pieces else 5, column]
                            for start in range(end) if (piece := word[start:end]) in pieces or end - start == 1))
        return np.log(sums[-1])

    found = model.word_scores(["aab", "b", "ba" * 30])
    assert np.allclose(found, [[total("▁" + w, c) for c in (0, 1)] for w in ["aab", "b", "ba" * 30]])
    assert model.identify([None, "123 !", "ab aab"])[0] == ["und", "und", "x"]


def test_language_scores_use_the_longest_pieces():
    pieces = ["▁", *"railwyst", "▁railwaystation"]
    model = language.fit_languages([("railwaystation " * 9, "x"), ("rail way " * 9, "y")], pieces)
    assert model.chances[pieces.index("▁railwaystation"), 0] > 0.5


def test_piece_tables_grow_until_every_piece_has_a_slot(monkeypatch):
    monkeypatch.setattr("parcelkit.llm.pieces.SLOTS", 4)
    table = PieceTable([chr(code) for code in range(100, 400)])
    assert table.find(np.arange(100, 400, dtype=np.uint64), -1).tolist() == list(range(300))


def test_toxic_words_are_found_in_new_forms():
    # made-up texts: "grobnik" stands for an insult
    rng = random.Random(8)
    sample = [(words(rng, 30) + (f" grobnik{rng.choice('aeiou')} " if i % 3 == 0 else " ") + words(rng, 5), int(i % 3 == 0))
              for i in range(240)]
    model = toxicity.fit_toxic_words(sample)
    clean, plain, gapped, empty = model.score([words(rng, 40), "you grobnik alpha3", "you g-robni.k!", None])
    assert plain > 0.7 > clean and gapped > clean and empty < 0.7
    assert toxicity.spaced_out(["so g r o b n i k there"]) == ["so grobnik there"]


def test_text_statistics_and_outliers(spark, docs, rows):
    found = {row["doc_id"]: row for row in outliers.reject_outliers(docs).collect()}
    for doc_id, text, *_ in rows:
        own = re.findall("[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
        repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)} \
            if len(own) < 1000 else None
        assert found[doc_id]["n_words"] == len(own)
        assert repeated is None or found[doc_id]["n_repeat_words"] == len(repeated)
        assert found[doc_id]["kept"] == (not found[doc_id]["base_failed"])  # too few texts to judge
    rng = random.Random(6)
    many = [(i, words(rng, rng.randrange(80, 200)), "en", "a", "") for i in range(300)]
    many.append((300, " ".join(word + "###$$$" for word in words(rng, 100).split()), "en", "a", ""))
    rejected = [row["doc_id"] for row in outliers.reject_outliers(spark.createDataFrame(many, COLUMNS)).collect() if not row["kept"]]
    assert rejected == [300]


def test_junk_is_found_where_it_is_common(spark):
    # made-up texts: a "#" after every word stands for junk
    rng = random.Random(7)
    texts = [words(rng, rng.randrange(80, 200)) for _ in range(300)]
    rows = [(i, text.replace(" ", "# " if i % 5 < 2 else " "), "en", "a", "") for i, text in enumerate(texts)]
    found = outliers.reject_outliers(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {row["doc_id"] for row in found if not row["kept"]} == {i for i in range(300) if i % 5 < 2}


def test_texts_of_rare_languages_are_judged(spark):
    # made-up texts: "###" after every word stands for junk
    rng = random.Random(9)
    texts = [words(rng, rng.randrange(80, 200)) for _ in range(160)]
    rows = [(i, text.replace(" ", "### " if i in (5, 155) else " "), "en" if i < 150 else "is", "a", "")
            for i, text in enumerate(texts)]
    for part in (rows, rows[100:]):  # beside a large language, and in a small table
        found = outliers.reject_outliers(spark.createDataFrame(part, COLUMNS)).collect()
        assert {row["doc_id"] for row in found if not row["kept"]} == {row[0] for row in part} & {5, 155}


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rng = random.Random(5)
    rows = [(i, "x" * rng.randrange(400), "en", "hot" if i % 3 else "cold", "") for i in range(1500)]
    found = sharding.shard_documents(spark.createDataFrame(rows, COLUMNS), shards=5).collect()
    size = [sum(row["size"] for row in found if row["shard"] == shard) for shard in range(5)]
    assert len(found) == 1500 and max(size) - min(size) < 1500
    for shard in range(5):
        slots = sorted(row["slot"] for row in found if row["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = np.round(rng.normal(size=(60, 4)), 1)
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)] + [(60, None), (61, [1.0, float("nan"), 0.0, 0.0])]
    table = spark.createDataFrame(rows, "id long, v array<float>")
    found = top_k.exact_top_k(table.where("id % 20 = 0"), table, "id", "v", k=5).collect()
    whole = np.floor(1024 * vectors.astype(np.float32).astype(float))
    expected = {(q, rank + 1, i, s) for q in (0, 20, 40) for rank, (s, i) in enumerate(
        sorted(((int(whole[q] @ whole[i]), i) for i in range(60) if i != q), key=lambda x: (-x[0], x[1]))[:5])}
    assert {tuple(row) for row in found} == expected


def test_main_text_without_furniture():
    page = ("<html><head><title>T</title></head><body><nav><a href=1>Home</a></nav><article><h1>Green river</h1><p>Water runs "
            "&amp; runs through <i>the</i>\n valley.</p><p>Stones stay where they are.</p></article>"
            "<footer>&copy; Site</footer></body></html>")
    model = extraction.fit_field(extraction.label_articles([page] * 40))
    text = "Green river\nWater runs & runs through the valley.\nStones stay where they are."
    assert model.main_text(page) == text
    assert model.main_text(page.replace("</article>", '<div class="comments"><p>Nice one!</p></div></article>')) == text
    assert model.main_text(None) == ""


def test_mixing_follows_targets(spark):
    rows = [(i, "same size", "en", "big" if i % 4 else "small", "") for i in range(4000)]
    table = spark.createDataFrame(rows, COLUMNS)
    mixed = mixing.mix_sources(table, targets={"big": 0.5, "small": 0.5}).groupBy("source").count().collect()
    assert all(abs(row["count"] - 2000) < 200 for row in mixed)


def test_empty_tables_give_empty_results(spark, docs):
    nothing = docs.limit(0)
    labels = spark.createDataFrame([], "id long, label int")
    for found in (near_duplicates.group_near_duplicates(nothing), outliers.reject_outliers(nothing),
                  sharding.shard_documents(nothing, shards=4), mixing.mix_sources(nothing),
                  toxicity.score_toxicity(nothing, labels),
                  language.identify_languages(nothing, labels, read_pieces(tokenizer_file("piece_bpe_32k.model")))):
        assert found.count() == 0
