import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from strata.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
A, B = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# made-up texts with unusual characters, white space and token strings
TEXTS = [None, "", " ", "  a  b ", "Hello world's they'll I'M 12³½ x_y", "a<|endoftext|> b</s> <s>", "​　x\x1c y\x85 z\x00 ",
         "a▁b is written like a space", "ünï 😀👩‍👩‍👧 𝒳𝓎 ١٢٣ 漢字かな", "a" * 3000, "tab\t\n\n  line\r\n end  \n", "\n \n  x", "é́ กำ 힣 ǅ ª º\xa0 \xa0x",
         "internationalisation  of   thoroughly    unusual     orthography " * 20, "Hello world's they'll I'M 12³½ x_y", "    deep\n        deeper"]


@pytest.fixture(scope="module")
def encoders():
    tokenizer = Tokenizer.from_file(A)
    tokenizer.encode_special_tokens = True
    return tokenizer, sentencepiece.SentencePieceProcessor(model_file=B)


def ends(sizes):
    at, found = 0, []
    for size in sizes:
        at += size
        found.append(at)
    return found


def plain(texts, encoders):
    """``(n_a, n_b, n_groups, links, groups)`` of each text, pair by pair."""
    tokenizer, model = encoders
    rows = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = tokenizer.encode(whole.decode(), add_special_tokens=False)
        b = model.encode(text or "")
        pieces = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, model.id_to_piece(b))]
        if not text or b"".join(pieces) != whole:
            rows.append((0, 0, 0, [], ""))
            continue
        a_ends, b_ends = ends([len(tokenizer.id_to_token(i)) for i in a.ids]), ends(map(len, pieces))  # a character a byte
        assert a_ends[-1] == len(whole)
        links = [(x, y) for x, end, size in zip(a.ids, a_ends, map(len, map(tokenizer.id_to_token, a.ids)))
                 for y, stop, piece in zip(b, b_ends, pieces) if end - size < stop and stop - len(piece) < end]
        cuts = sorted(set(a_ends) & set(b_ends))
        groups = [",".join(str(i) for i, e in zip(a.ids, a_ends) if low < e <= cut) + "|" + ",".join(str(i) for i, e in zip(b, b_ends) if low < e <= cut)
                  for low, cut in zip([0, *cuts], cuts)]
        rows.append((len(a.ids), len(b), len(cuts), links, ";".join(groups)))
    return rows


@pytest.mark.parametrize("listed", [0, 40, 1 << 20])
def test_alignment_equals_a_comparison_of_all_tokens(spark, encoders, monkeypatch, listed):
    monkeypatch.setattr(alignment, "LISTED", listed)  # the rest is counted by a shuffle
    want = plain(TEXTS, encoders)
    counts = Counter(pair for row in want for pair in set(row[3]))
    most = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, rare string").repartition(3)
    for row in alignment.align(frame, A, B).collect():
        a, b, groups, links, shown = want[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.groups) == (a, b, groups, len(links), shown), TEXTS[row.doc_id]
        assert (row.n_best, row.count_sum) == (sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links))


def test_random_texts_and_small_memory(encoders, monkeypatch):
    monkeypatch.setattr(alignment, "AT_ONCE", 5)
    monkeypatch.setattr(alignment, "REMEMBERED", (10, 1000))
    rnd = random.Random(5)
    pools = ["ab  'st\n\t", [chr(c) for c in range(1, 0x250)], [chr(c) for c in range(0x250, 0x2581)], [chr(c) for c in range(0x1D400, 0x1F700)] + list(" a1")]
    texts = ["".join(rnd.choices(pool, k=60)) for pool in pools for _ in range(60)]
    aligner = alignment.Aligner(alignment.bpe.vocabulary(A), alignment.pieces(B))
    groups = [[] for _ in texts]
    for row, parts in aligner.blocks(texts):
        groups[row] += [aligner.groups[i] for i in parts]
    for text, found, (*_, want) in zip(texts, groups, plain(texts, encoders)):
        assert ";".join(found) == want, repr(text)


def test_an_empty_table_stays_empty(spark):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string"), A, B).collect() == []
