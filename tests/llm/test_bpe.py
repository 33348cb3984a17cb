import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import bpe, common, lexicon

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
# made-up texts with unusual characters, runs and token strings
TEXTS = [None, "", " ", "  a  b ", "Hello world's they'll I'M 12³½ x_y", "a<|endoftext|> b<|endoftext|>", "​　x\x1c y\x85z ",
         "ünï 😀👩‍👩‍👧 𝒳𝓎 ١٢٣ 漢字かな", "a" * 5000, "xyz" * 700 + "!?" * 900, "tab\t\n\n  line\r\n end  ", "é́ กำ 힣 ǅ ª º",
         "thorreou ingthe " * 3000]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(PATH)


def test_words_are_found_with_their_ids_and_others_are_not(tmp_path):
    rnd = random.Random(1)
    words = {bytes(rnd.choices(b"abc\xff\x00", k=rnd.randrange(1, 9))): [rnd.randrange(99)] * rnd.randrange(4) for _ in range(900)}
    held = dict(list(words.items())[::2])
    lexicon.write(str(tmp_path / "x"), held)
    found = lexicon.Lexicon(str(tmp_path / "x"))
    asked = [*words, b"", b"zzz"]
    numbers = found.find(asked)
    for word, number in zip(asked, numbers):
        assert (list(found.output(number)) if number >= 0 else None) == held.get(word)
    states, _ = lexicon._automaton(sorted([b"stations", b"rations", b"nations"]))
    assert len(states) == 9  # n-, r- and st- lead into one shared "ations"
    lexicon.write(str(tmp_path / "empty"), {})
    assert list(lexicon.Lexicon(str(tmp_path / "empty")).find([b"a"])) == [-1]


def test_random_characters_encode_as_the_tokenizer_does(reference):
    rnd = random.Random(5)
    encoder = bpe.Encoder(bpe.vocabulary(PATH), None)
    pools = ["ab 'st\n", [chr(c) for c in range(1, 0x250)], [chr(c) for c in range(0x250, 0x3100)],
             [chr(c) for c in range(0x1D400, 0x1F700)] + list(" a1")]
    for pool in pools:
        for _ in range(150):
            text = "".join(rnd.choices(pool, k=60))
            assert list(np.frombuffer(next(encoder.encode([text])), np.int32)) == reference.encode(text, add_special_tokens=False).ids, repr(text)


def test_frequent_words_are_whole_levels_within_the_size(spark):
    counts = spark.createDataFrame([("a", 100), ("b", 99), ("c", 40), ("d", 3), ("e", 3), ("f", 1)], "word string, n long")
    for size, words in ((0, ""), (1, ""), (2, "ab"), (4, "abc"), (5, "abcde"), (9, "abcdef")):
        assert sorted(r.word for r in common.most_frequent(counts, size).collect()) == list(words)
    assert common.most_frequent(counts.limit(0), 5).collect() == []


def test_long_words_are_not_counted(spark):
    frame = spark.createDataFrame([("漢" * 50_000,), ("ab ab",), ("x" * 65,), (None,), ("",)], "text string")
    assert sorted(bpe.word_counts(frame).collect()) == [("", 1), ("ab", 2)]


def test_texts_encode_as_the_tokenizer_does_and_come_back(spark, reference):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    name = bpe.build_lexicon(frame, PATH, size=5)
    for used in (None, name):
        got = bpe.decode(bpe.encode(frame, PATH, lexicon=used), PATH).collect()
        assert len(got) == len(TEXTS)
        for row in got:
            text = TEXTS[row.doc_id] or ""
            assert row.token_ids == reference.encode(text, add_special_tokens=False).ids
            assert row.decoded == text == reference.decode(row.token_ids, skip_special_tokens=False)
    odd = spark.createDataFrame([([64, None, -5, 10**9, 65],), (None,), ([],), ([447],)], "token_ids array<int>")
    broken = reference.decode([447], skip_special_tokens=False)
    assert [r.decoded for r in bpe.decode(odd, PATH).collect()] == [reference.decode([64, 65]), "", "", broken]
    assert bpe.decode(bpe.encode(frame.limit(0), PATH), PATH).collect() == []
