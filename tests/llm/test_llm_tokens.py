"""Exact encoding, round trips and token counts."""

import os
import random
from cProfile import Profile
from functools import lru_cache
from itertools import product

import pyarrow as pa
import pytest

from larkspur.llm import bpe, tokencounts

TEXTS = ["Plain words, don't break 's.", "a  b   c\n\n d \t e f", "日本語 🎉🎉 naïve", " ", "", None, "x" * 5000,
         "\x00\x01 <|endoftext|>", "word " * 3000, "word " * 3000]


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.vocabulary_file("byte_bpe_multi_50k.tiktoken")


def test_ids_equal_the_reference_library_and_decode_to_the_text(frame, ranks):
    import tiktoken

    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(ranks), special_tokens={})
    encoded = bpe.encode(frame(TEXTS), ranks)
    assert encoded.count() == len(TEXTS)
    for row in encoded.collect():
        assert row.ids == library.encode_ordinary(row.text or "")
    for row in bpe.decode(encoded, ranks).collect():
        assert bytes(row.decoded) == (row.text or "").encode()


def test_mixed_parts_of_all_lengths_equal_the_reference_library(ranks):
    """Made-up texts in which white space, letters, digits and marks meet in every order."""
    import tiktoken

    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(ranks), special_tokens={})
    rng = random.Random(4)
    texts = ["".join(rng.choices(" \n\t\u3000aabcdeéж日🎉'12.,st!", k=rng.randint(0, 60))) for _ in range(3000)]
    texts += ["foo\n ", "a\n \nb", *("".join(rng.choices("aehnrst", k=n)) for n in range(1, 140))]
    assert bpe.encoder(ranks).encode(pa.array(texts)).to_pylist() == list(map(library.encode_ordinary, texts))


def test_new_words_cost_few_calls_to_encode(ranks):
    """Most time over a large corpus goes into words that weren't met before."""
    words = ["".join(letters) for letters in product("abcdefgh", repeat=5)]
    texts = pa.array([" ".join(words[i::100]) for i in range(100)])
    encode = bpe.encoder(ranks).encode
    with Profile() as profile:
        encode(texts)
    assert sum(entry.callcount for entry in profile.getstats()) < 8 * len(words)


def test_empty_table(frame, ranks):
    assert bpe.decode(bpe.encode(frame(["x"]).where("false"), ranks), ranks).collect() == []


def test_trie_counts_equal_a_plain_search():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.0, "ab": -2.5, "▁a": -2.2, "ba": -3.0, "bab": -3.5}
    trie = tokencounts.TokenTrie(scores)

    def plain(word):
        @lru_cache(None)
        def best(at):
            if at == len(word):
                return 0.0, 0
            size = len(word[at].encode())
            score, tokens = best(at + 1)
            found = [(score + size * trie.worst, tokens - size)]
            for end in range(at + 1, len(word) + 1):
                if word[at:end] in scores:
                    score, tokens = best(end)
                    found.append((score + scores[word[at:end]], tokens - 1))
            return max(found)
        return -best(0)[1]

    for word in ["▁ab", "▁abab", "▁babab", "▁é", "▁aéb", "▁" + "ab" * 80, "▁ab"]:
        assert trie.count(word) == plain(word)
