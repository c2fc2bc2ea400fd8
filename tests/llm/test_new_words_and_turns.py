"""Token counts, spelling variants and conversation tries on small rows made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelspark.llm import prefixtrie, queries, spelling, tokencounts

PARTS = ["'s", "'", "t", "re", "ve", "'ll", " ", "  ", "\n", "\t", "a", "é", "1", "²", "!", "--", "ß", "漢", "😀", "<|endoftext|>", "<|endof", "text|>",
         "don't", "I'm", "'S", "\r\n", "x" * 50, "The quick", " ", "　"]


@pytest.fixture(scope="module")
def odd_texts():
    """Marks, blanks and special strings in every order; null, empty and very long texts."""
    rng = random.Random(3)
    mixed = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    return mixed + [None, "", "<|endof", "text|>", "the " * 300_000, "ab" * 5000, " " * 3000 + "x", "é" * 2000, "z" * 200_000]


def test_token_counts_are_the_librarys(spark, odd_texts):
    path = tokencounts.default_tokenizer_path()
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string")
    got = {r.doc_id: r.n for r in docs.select("doc_id", tokencounts.count_tokens(F.col("text"), path).alias("n")).collect()}
    expected = library.encode_batch([t or "" for t in odd_texts], add_special_tokens=False)
    assert got == {i: len(x.ids) for i, x in enumerate(expected)}


def test_token_counts_after_forgetting_states(odd_texts, monkeypatch):
    monkeypatch.setattr(tokencounts, "MOST_STATES", 50)
    monkeypatch.setattr(tokencounts, "SLICE", 1000)
    counter = tokencounts.Transducer(tokencounts.default_tokenizer_path())
    texts = [t for t in odd_texts if t and len(t) < 5000]
    data = [t.encode() for t in texts]
    ends = [sum(map(len, data[: i + 1])) for i in range(len(data))]
    assert counter.count(b"".join(data), tokencounts.np.array(ends)).tolist() == [
        len(x.ids) for x in counter.library.encode_batch(texts, add_special_tokens=False)]


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        tokencounts.Transducer(queries.tokenfiles.default_tokenizer_path())


def test_token_count_table(spark, tmp_path):
    rows = [(1, "Hello world", "x"), (2, None, "y"), (3, "", None), (3, "é " * 2000, None)]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {(r.doc_id, r.n_bytes): (r.n_tokens, r.over_limit) for r in queries.token_counts(spark, str(tmp_path)).collect()}
    assert got == {(1, 11): (2, False), (2, 0): (0, False), (3, 0): (0, False), (3, 6000): (2001, True)}


def test_spelling_variants_by_hand(spark):
    text = "colour " * 9 + "COLOR " * 4 + "colur " * 3 + "colours " * 3 + "flavour " * 2 + "Été_étés étéss " * 3 + "four " * 9
    docs = spark.createDataFrame([(1, text, "a"), (2, None, "b"), (3, "", "c"), (4, "12 漢字", "d")], "word long, text string, n string")
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
    assert got == {
        "colour": (None, "colour", 9, 3, None), "color": ("colour", "colour", 4, 2, 9), "colur": ("colour", "colour", 3, 2, 9),
        "colours": ("colour", "colour", 3, 1, 9), "étéss": (None, "étéss", 3, 0, None)}
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_small_shards_find_the_same_neighbours(spark):
    rng = random.Random(5)
    words = sorted({"".join(rng.choice("abc") for _ in range(rng.randint(1, 7))) for _ in range(500)})
    table = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, n long")
    found = {(r.word, r.near): r.near_n for r in spelling.near_words(table).collect()}
    assert found == {(r.word, r.near): r.near_n for r in spelling.near_words(table, shard_words=7).collect()}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    assert found == {(a, b): words.index(b) + 1 for a in words for b in words if near(a, b)}


def test_forms_lead_to_the_last_word(spark):
    chain = [(f"w{i:02}", f"w{i + 1:02}") for i in range(20)] + [("w20", None), ("v", "w03")]
    got = {r.word: r.root for r in spelling.last_forms(spark.createDataFrame(chain, "word string, form string")).collect()}
    assert got == {w: "w20" for w, form in chain if form}


@pytest.mark.parametrize("block_turns", [1, 2, 5])
def test_conversation_trie_by_hand(spark, block_turns):
    said = {1: "abcdef", 2: "abcdef", 3: "abcxyz", 4: "abc", 5: "q", 6: ""}
    turns = [(c, i, "user", x + " word") for c, text in said.items() for i, x in enumerate(text)] + [(None, 1, "user", "lost")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    nodes, ends = prefixtrie.prefix_trie(table, spark.createDataFrame([(c,) for c in said], "conv_id long"), block_turns=block_turns)
    rows = nodes.collect()
    assert {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved) for r in rows} == {
        (1, 0): (None, 6, 2, 3, 24), (1, 1): (1, 4, 1, 2, 24), (1, 2): (1, 4, 1, 2, 18), (1, 3): (1, 4, 2, 2, 12),
        (1, 4): (1, 2, 1, 1, 6), (1, 5): (1, 2, 1, 1, 4), (1, 6): (1, 2, 0, 1, 2),
        (3, 4): (1, 1, 1, 1, 0), (3, 5): (3, 1, 1, 1, 0), (3, 6): (3, 1, 0, 1, 0), (5, 1): (1, 1, 0, 1, 0)}
    place = {r.node: (r.conv_id, r.depth) for r in rows}
    assert {r.conv_id: place[r.node] for r in ends.collect()} == {1: (1, 6), 2: (1, 6), 3: (3, 6), 4: (1, 3), 5: (5, 1), 6: (1, 0)}
    assert {place[r.parent][1] + 1 == r.depth for r in rows if r.parent} == {True}


def test_conversation_trie_without_rows(spark):
    nodes, ends = prefixtrie.prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert nodes.count() == ends.count() == 0
