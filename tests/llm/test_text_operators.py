"""Operators on single texts, on rows made up for the tests."""

from __future__ import annotations

import random
import os

import numpy as np
import pytest

import corpus_pipeline
from rentwatch.llm import benchmark_leaks, byte_bpe, main_text, personal_data, toxicity, words

ODD_TEXTS = [None, "", " ", "a", "  two  spaces \n\n and lines\t", "½a 1½,² x_y don't", "naïve Ünïcode 日本語 🙂🙂", "a" * 3000,
             "<|endoftext|> is text", "x\x1c y  z\xa0w", "no end ", "\n \n b", "it''s 'S ... 1234567 a.\nB"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id bigint, text string, _found string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"])
def test_word_encoder_equals_the_library(name):
    data = words.tokenizer_file(name)
    encoder = (words.vocabulary_encoder if name.endswith("json") else words.rank_encoder)(data)
    for text in ODD_TEXTS * 2:
        assert np.frombuffer(encoder.ids(text or ""), "<u4").tolist() == encoder.encode(text or ""), repr(text)


def test_long_texts_are_stitched_and_decode_to_themselves(spark):
    ranks = words.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    texts = [*ODD_TEXTS, "don't  stop, 12 é\n" * 900, "b" * 9000, "word " * 3000 + " " * 5000 + "end"]
    tokens = byte_bpe.decode_ids(byte_bpe.encode_texts(frame(spark, texts), ranks, chunk_chars=4000), ranks).collect()
    assert len(tokens) == len(texts)
    for row in tokens:
        text = texts[row["doc_id"]] or ""
        assert row["bytes"].decode() == text
        assert np.frombuffer(row["ids"], "<u4").tolist() == words.rank_encoding(ranks).encode_ordinary(text)


def test_encoding_stage_tells_whether_ids_decode_to_the_text(spark):
    documents = frame(spark, [*ODD_TEXTS, "word é " * 12000])
    rows = corpus_pipeline.encode(spark, documents, "").collect()
    assert len(rows) == len(ODD_TEXTS) + 1 and all(r["round_trip"] for r in rows)
    ranks = words.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    other = byte_bpe.encode_texts(frame(spark, ["one", "two"]), ranks)
    rows = byte_bpe.with_round_trip(other, frame(spark, ["one", "three"]), ranks).collect()
    assert {r["doc_id"]: r["round_trip"] for r in rows} == {0: True, 1: False}


def test_main_text():
    page = """<title>x</title><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One<b>two</b><br>three
      </p><script>if (a < b) "</p>"</script><div class="comments"><p>Nice!</p></div></article><footer>me</footer>"""
    assert main_text.main_text(page, main_text.trained_tree()) == "A & B Onetwo three"
    assert [main_text.main_text(p, main_text.trained_tree()) for p in ("", "<!-- ", "<p")] == ["", "", ""]


@pytest.mark.parametrize("page,text", [
    ('<div class="content with-sidebar"><article><p>It stands in a named box.</p></article></div>', "It stands in a named box."),
    ('<article class="post no-comments"><h1>T</h1><p>So does this.</p></article>', "T So does this."),
    ('<div class="site header-fixed"><article><p>And this.</p></article></div>', "And this."),
    ("<h1>News</h1><p>One two.</p><p>Three four five.</p><p>Six.</p>", "News One two. Three four five. Six."),
    ('<article><p>Real text is here.</p><ul><li><a href=/a>Related one two</a></li><li><a href=/b>Related three</a></li></ul>'
     '<p class="advert">Buy now two for one today only</p></article>', "Real text is here."),
    ('<div><a href=/1>a link menu with quite a lot of words in it</a> <a href=/2>and more of them, so seventeen</a></div>'
     "<article><p>Text of the article.</p></article>", "Text of the article."),
    ("<article><p title=it's>First part isn't lost when quotes stray.</p><p>Second.</p></article>",
     "First part isn't lost when quotes stray. Second."),
])
def test_main_text_of_odd_layouts(page, text):
    assert main_text.main_text(page, main_text.trained_tree()) == text


def test_main_text_of_pages_put_together_from_known_parts():
    # Made-up pages: every part is known to be article text or not.
    draw, tree = random.Random(2), main_text.trained_tree()
    words = "river town old bridge stone water house garden".split()

    def say(low, high):
        return " ".join(draw.choices(words, k=draw.randint(low, high)))

    for number in range(300):
        wanted = [say(2, 8)] + [say(2, 60) for _ in range(draw.randint(1, 12))]
        body = f"<h1>{wanted[0]}</h1>" + "".join(f"<p>{text}</p>" for text in wanted[1:])
        body = draw.choice(["<article>{}</article>", "<div class=text>{}</div>", "<main id='content'>{}</main>", "{}"]).format(body)
        links = "".join(f"<li><a href=/{n}>{say(1, 4)}</a></li>" for n in range(draw.randint(2, 9)))
        side = draw.choice([f"<aside><p>{say(3, 20)}</p></aside>", f'<div class="ad">{say(3, 20)}</div>', f"<nav>{say(1, 9)}</nav>", ""])
        page = f"<ul>{links}</ul>{side}{body}<footer>{say(2, 15)}</footer>"
        assert main_text.main_text(page, tree) == " ".join(wanted), (number, page)


def test_main_text_takes_long_pages_in_their_stride():
    tree = main_text.trained_tree()
    assert main_text.main_text("<div>" * 50_000 + "<p>deep", tree) == "deep"
    assert len(main_text.main_text("<p>a b</p></ul>" * 100_000, tree)) == 4 * 100_000 - 1


def test_main_text_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, "<article><p>Yes", "old")], "page_id bigint, html string, text string")
    rows = main_text.extract_main_text(pages).orderBy("page_id").collect()
    assert [(r["text"], r["n_chars"]) for r in rows] == [("", 0), ("Yes", 3)]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_personal_data(spark):
    # Made-up numbers; the card numbers pass the check sum.
    texts = ["a.b@c.example.org 1.2.3.400 10.0.0.1", "4111111111111111 5500005555555559", "+1 (555) 555-0100 10.0.0.1",
             "Version 2.0. of 2024-01-02 12:30", None, "@@@" + "9" * 50]
    rows = personal_data.find_personal_data(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r["spans"] for r in rows] == ["email:0:17,ip:28:36", "card:0:16,card:17:33", "phone:0:17,ip:18:26", "", "", ""]
    assert [r["base_spans"] for r in rows] == ["email:0:17,ip:28:36", "", "ip:18:26", "", "", ""]
    masked = personal_data.mask_personal_data(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in masked][1:5] == ["[CARD] [CARD]", "[PHONE] [IP]", texts[3], None]


def test_personal_data_in_long_logs_and_odd_runs():
    # A made-up log of 5 MB, and numbers run together with marks.
    model, lines = personal_data.trained_model(), 60_000
    log = "\n".join(f"12:30:{n % 60:02d} 10.0.{n % 250}.7 GET /x/{n} +1 (555) 555-{n % 10000:04d} user{n}@x.example" for n in range(lines))
    (base, spans), = personal_data.find_spans([log], model)
    assert [sum(s[1] == kind for s in base) for kind in range(4)] == [lines, lines, 0, lines] and set(base) <= set(spans)
    draw = random.Random(4)
    parts = ["1", "23", "4111111111111111", "+1 (555) 555-0100", "10.0.0.1", "a@b.co", " ", ".", "-", "@", "x", "\n", "+", "(", "999999999", "²"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(20_000)]
    for text, (base, spans) in zip(texts, personal_data.find_spans(texts, model)):
        ends = [(s, e) for s, _, e in spans if (s, _, e) not in base]
        assert set(base) <= set(spans) and all(e <= s2 or s >= e2 for s, e in ends for s2, _, e2 in base), text


def test_paraphrased_passages_equal_a_search_of_every_stretch(spark):
    # Made-up words; half of the texts hold a passage in which words were replaced, dropped or added.
    draw, vocabulary = random.Random(6), [f"w{n}" for n in range(400)]
    items = [draw.choices(vocabulary, k=draw.randint(12, 40)) for _ in range(25)]
    texts = []
    for number in range(60):
        words = draw.choices(vocabulary, k=draw.randint(0, 150))
        if number % 2:
            change = draw.choice([0.0, 0.15, 0.3, 0.5])
            at = draw.randint(0, len(words))
            words[at:at] = [w for word in draw.choice(items) for w in (
                [word] if draw.random() >= change else draw.choice([[], [draw.choice(vocabulary)], [word, draw.choice(vocabulary)]]))]
        texts.append(words)
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(99, None)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(99, "")], "item_id bigint, text string")
    found = {(r.doc_id, leak.item_id) for r in benchmark_leaks.with_leaks(documents, benchmark).collect() for leak in r.leaks}

    def best(item, text):
        places, size = benchmark_leaks.word_places([w.encode() for w in item]), len(item)
        text = [w.encode() for w in text]
        return max(benchmark_leaks.common_length(places, size, text[at : at + size + size // 4 + 1]) for at in range(len(text) + 1)) / size

    share = {(t, i): best(item, text) for t, text in enumerate(texts) for i, item in enumerate(items)}
    wanted = {pair for pair, value in share.items() if value >= 0.6}
    assert len(wanted) > 20 and found <= wanted and len(found) >= 0.9 * len(wanted), (wanted - found, found - wanted)
    assert {pair for pair, value in share.items() if value == 1} <= found


def test_automaton_accepts_words_within_one_edit():
    terms = ["loser", "scum", "losers"]
    automaton = toxicity.LexiconAutomaton(terms)

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    for word in ["loser", "l0ser", "losr", "looser", "osers", "scum", "scam", "lo", "", "xloserx", "closers", "lozerz"]:
        near = min([e for t in terms if (e := edits(word, t)) <= (len(t) >= 5)], default=-1)
        assert automaton.match(word) == near, word


def test_toxicity_learns_from_its_fold_only(spark):
    # Made-up texts: a nonsense word marks the toxic ones.
    texts = [f"w{chr(97 + i % 26)} {'gruffle' if i % 3 == 0 else 'plain'} x{chr(97 + i % 7)}" for i in range(600)] + [None, "grufle"]
    documents = frame(spark, texts)
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(600)], "doc_id bigint, quality int, toxic int")
    rows = toxicity.score_toxicity(documents, labels).collect()
    assert all((r["predicted"] == 1) == (r["doc_id"] % 3 == 0) for r in rows if r["held_out"] and r["doc_id"] < 600)
    assert toxicity.score_toxicity(documents, labels.limit(0)).where("predicted = 1").count() == 0


def test_common_subsequence():
    def plain(a, b):
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        return table[-1][-1]

    draw = np.random.default_rng(1)
    for _ in range(200):
        a, b = ([bytes([c]) for c in draw.integers(97, 102, draw.integers(1, 30))] for _ in range(2))
        assert benchmark_leaks.common_length(benchmark_leaks.word_places(a), len(a), b) == plain(a, b)


def test_leaks_are_found_in_order_and_elsewhere_not(spark):
    name = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    item = " ".join(name(1000 + 7 * i) for i in range(30))
    other = " ".join(name(5000 + 3 * i) for i in range(200))
    changed = " ".join("new" if i % 6 == 2 else w for i, w in enumerate(item.split()))
    texts = [other, f"{other} {item.upper()}! {other}", f"{other} {changed}", None, " ".join(reversed(item.split()))]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id bigint, text string")
    rows = benchmark_leaks.with_leaks(frame(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [[leak["item_id"] for leak in r["leaks"]] for r in rows] == [[], [7], [7], [], []]


def test_only_paraphrases_need_the_answer(spark):
    name = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    item = [name(1000 + 7 * i) for i in range(30)]
    changed = " ".join("new" if i % 6 == 2 else w for i, w in enumerate(item))
    texts = [" ".join(item), changed, f"{changed} forty two"]
    benchmark = spark.createDataFrame([(7, " ".join(item), "Forty two")], "item_id bigint, text string, answer string")
    rows = benchmark_leaks.with_leaks(frame(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [[leak["item_id"] for leak in r["leaks"]] for r in rows] == [[7], [], [7]]


def test_a_passage_that_most_documents_hold_is_found_in_each(spark):
    draw = np.random.default_rng(3)
    name = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    passage, rare = ([name(i) for i in range(start, start + 24)] for start in (1000, 2000))
    changed = ["new" if i % 6 == 2 else w for i, w in enumerate(passage)]
    around = lambda: [name(i) for i in draw.integers(5000, 9000, 60)]
    texts = [" ".join(around() + (changed if i % 3 == 1 else passage) + rare[: i % 5] + around()) for i in range(40)]
    texts += [" ".join(around()) for _ in range(10)]
    benchmark = spark.createDataFrame([(1, " ".join(passage)), (2, " ".join(rare))], "item_id bigint, text string")
    rows = benchmark_leaks.with_leaks(frame(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [[leak["item_id"] for leak in r["leaks"]] for r in rows] == [[1]] * 40 + [[]] * 10


def test_tokenizer_folder_is_an_argument():
    assert words.tokenizer_file("byte_bpe_50k.json", os.environ["TOKENIZER_DIR"])
