import random
import re

from strata.llm import repeats


def sentence(rnd, n):
    return " ".join(f"w{rnd.randrange(5000)}" for _ in range(n)) + ". "


def test_units_cover_the_text_in_any_case_and_spacing():
    text = "Öne two. Three four five six.\nseven eight nine ten eleven. End"
    got = repeats.units(text)
    assert "".join(text[a:b] for a, b, _ in got) == text and text.index("seven") in [a for a, _, _ in got]
    assert [d for _, _, d in got] == [d for _, _, d in repeats.units(text.replace("T", "t").replace(" ", " \t"))]
    assert repeats.units("") == repeats.units(" \n ") == []
    assert [d for _, _, d in repeats.units("a b")] != [d for _, _, d in repeats.units("b a")]


def test_a_passage_without_a_whole_long_sentence_is_found(spark):
    rnd = random.Random(3)
    rows, passages = [], []
    for i in range(40):
        passage = sentence(rnd, 18) + sentence(rnd, 20) + sentence(rnd, 14).rstrip(". ")
        passages.append(passage)
        rows += [(i, sentence(rnd, 7).rstrip(". ") + " " + passage + " " + sentence(rnd, 9)),
                 (100 + i, sentence(rnd, 40) + sentence(rnd, 3).rstrip(". ") + " " + passage + " " + sentence(rnd, 30))]
    texts = dict(rows)
    spans = repeats.repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.first_id) for r in spans) == [(100 + i, i) for i in range(40)]
    for r in spans:
        gone = texts[r.doc_id][r.start:r.end].strip()
        assert gone in passages[r.first_id] and len(gone.split()) >= 25


def test_text_that_repeats_itself_keeps_its_first_words(spark):
    frame = spark.createDataFrame([(1, "and on " * 100), (2, "and on " * 100)], "doc_id int, text string")
    left = {r.doc_id: r.text.split() for r in repeats.without_repeats(frame).collect()}
    assert repeats.MIN_WORDS <= len(left[1]) < 2 * repeats.MIN_WORDS and left[2] == []


def test_text_without_punctuation_has_units_too():
    rnd = random.Random(2)
    passage = " ".join(f"w{rnd.randrange(5000)}" for _ in range(120))
    texts = ["start here " + passage + " end", "other words " + passage]
    a, b = ({digest for _, _, digest in repeats.units(text)} for text in texts)
    assert len(a & b) > 8
    assert len(repeats.units("and " * 200)) == 8


def test_documents_with_a_long_repeat_equal_those_of_a_plain_search(spark):
    rnd = random.Random(12)
    stock = [sentence(rnd, rnd.randrange(4, 40)) for _ in range(400)]
    texts = {i: rnd.choice(["", "\n"]).join(rnd.choice(stock) if rnd.random() < 0.05 else sentence(rnd, 12) for _ in range(12)) for i in range(300)}
    for i in range(0, 300, 6):  # 51 words of an earlier document
        starts, at = [m.start() for m in re.finditer(r"\S+", texts[i])], rnd.randrange(40)
        before, after = texts[i + 3].split(" ", 30)[:30], texts[i + 3].split(" ", 30)[30]
        texts[i + 3] = " ".join(before) + " " + texts[i][starts[at]:starts[at + 51]] + after

    def repeating(size):
        seen, found = set(), set()
        for i, text in texts.items():
            words = text.lower().split()
            runs = {tuple(words[j:j + size]) for j in range(len(words) - size + 1)}
            if runs & seen:
                found.add(i)
            seen |= runs
        return found

    got = {r.doc_id for r in repeats.repeated_spans(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert repeating(51) <= got <= repeating(25) and len(repeating(51)) >= 50


def test_a_passage_inside_other_text_stays_once(spark):
    rnd = random.Random(8)
    passage = "".join(sentence(rnd, 9) for _ in range(7))
    texts = {i: sentence(rnd, 30) + f"start{i} " + passage + sentence(rnd, 20) for i in (4, 2, 9)}
    texts |= {5: sentence(rnd, 80), 6: None, 7: "", 8: sentence(rnd, 9), 1: "Of the. " * 3}
    frame = spark.createDataFrame([(i, t, 0) for i, t in texts.items()] + [(None, "lonely " * 9, 0), (3, "a b " * 90_000, 0)],
                                  "doc_id long, text string, start int")
    spans = repeats.repeated_spans(frame).collect()
    assert sorted((r.doc_id, r.first_id) for r in spans if r.doc_id != 3) == [(4, 2), (9, 2)]
    spans = [r for r in spans if r.doc_id != 3]  # repeats itself
    for r in spans:
        gone = texts[r.doc_id][r.start:r.end]
        assert gone in passage and len(gone.split()) >= 45
    cleaned = repeats.without_repeats(frame)
    assert cleaned.columns == frame.columns
    left = {r.doc_id: r.text for r in cleaned.collect()}
    assert len(left) == 10 and all(left[i] == texts[i] for i in (1, 2, 5, 6, 7))
    for r in spans:
        assert left[r.doc_id] == texts[r.doc_id][:r.start] + texts[r.doc_id][r.end:]
    assert repeats.without_repeats(frame.limit(0)).collect() == []


def test_repeats_within_one_document_are_removed_too(spark):
    rnd = random.Random(9)
    line = sentence(rnd, 30).strip() + "\n"
    frame = spark.createDataFrame([(1, line + sentence(rnd, 30).strip() + "\n" + line)], "doc_id int, text string")
    rows = repeats.repeated_spans(frame).collect()
    assert [(r.doc_id, r.first_id) for r in rows] == [(1, 1)] and rows[0].start > len(line)


def test_short_lines_repeat_when_fewer_words_are_asked_for(spark):
    rnd = random.Random(9)
    line = sentence(rnd, 12).strip() + "\n"
    frame = spark.createDataFrame([(1, line + "Other words stand here in this one line alone.\n" + line)], "doc_id int, text string")
    rows = repeats.repeated_spans(frame, min_words=8).collect()
    assert [(r.doc_id, r.first_id) for r in rows] == [(1, 1)] and rows[0].start > len(line)
