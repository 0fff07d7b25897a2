"""Shards, packing, token counts and page text on small rows."""

import os
import random
import time
import zlib
from collections import defaultdict
from math import ceil

import pytest
from tokenizers import Tokenizer

from schoolstats.llm.html_text import block_costs, extract_main_text, main_text, minimum_cut, page_blocks
from schoolstats.llm.packing import pack_documents
from schoolstats.llm.sharding import shuffle_into_shards, write_shards
from schoolstats.llm.token_counts import WORD_START, PieceCounter, count_tokens

SCHEMA = "doc_id long, text string, shard string, slot string, length string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(["school", "Räume", "it's", "12", "  ", "\n"])
                         for _ in range(rng.randrange(300)))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "word " * 30_000), (5, rows[5][1]),
             (903, "one\n <|endoftext|> two<|endoftext|>")]
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA)


def test_shards_hold_every_row_once_in_gapless_slots(docs, tmp_path):
    placed = shuffle_into_shards(docs, 6, bucket_bytes=20_000)
    rows = placed.collect()
    assert sorted((r.doc_id, r.text or "") for r in rows) == sorted(
        (r.doc_id, r.text or "") for r in docs.collect())
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.size == len((r.text or "").encode()) + 8
        assert r.grown_shard in (r.shard, 6)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    grown = {r.doc_id: r.shard for r in shuffle_into_shards(docs, 7).collect()}
    assert all(grown[r.doc_id] == r.grown_shard for r in rows)
    assert sorted(map(str, placed.collect())) == sorted(map(str, rows))
    written = write_shards(placed, str(tmp_path / "shards"))
    assert sorted(map(str, written.select(placed.columns).collect())) == sorted(map(str, rows))
    assert shuffle_into_shards(docs.limit(0), 6).count() == 0


@pytest.mark.skipif(not TOKENIZERS, reason="needs vocabulary files")
def test_packing_keeps_every_token(docs):
    ranks = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    encode = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json")).encode
    ids = {r.doc_id: [*encode(r.text or "", add_special_tokens=False).ids, 2] for r in docs.collect()}
    rows = pack_documents(docs, ranks).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert len(part) == r.length <= 1024
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
        assert r.piece == 0 or r.length == 1024
        pieces[r.doc_id].append(r.length)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert all(sum(p) == len(ids[i]) * (1 + (i == 5)) for i, p in pieces.items())
    assert set(pieces) == set(ids)
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 1024
    assert len(sequences) <= ceil(sum(map(sum, pieces.values())) / 1024 * 1.02) + 1
    assert pack_documents(docs.limit(0), ranks).count() == 0


def greedy(pieces, word):
    word, count = WORD_START + word, 0
    while word:
        size = next((k for k in range(len(word), 0, -1) if word[:k] in pieces), 0)
        if not size:
            return -1
        word, count = word[size:], count + 1
    return count


def test_piece_counts_match_greedy_matching(spark):
    rng = random.Random(9)
    for _ in range(40):
        pieces = {WORD_START, WORD_START + "a"} | {
            rng.choice(["", WORD_START]) + "".join(rng.choice("abc") for _ in range(rng.randint(1, 5)))
            for _ in range(rng.randint(1, 20))}
        counter = PieceCounter(pieces)
        for _ in range(200):
            word = "".join(rng.choice("abcd"[:3 + (rng.random() < 0.1)]) for _ in range(rng.randrange(12)))
            assert counter.count(word) == greedy(pieces, word)
    docs = spark.createDataFrame([(1, "ab ab\nzz"), (2, None), (3, "")], "doc_id long, text string")
    rows = count_tokens(docs, [WORD_START, "a", "b", "ab"]).collect()
    assert [tuple(r) for r in sorted(rows)] == [(1, 3, 5, 1), (2, 0, 0, 0), (3, 0, 0, 0)]


# A page made up for the test.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies for you and yours.</div>
<article><h1>A &amp; B</h1><p>First <b>li</b>nked para.<p>Second<br>one<script>var t="</p>";</script></p>
<aside>Also read this</aside><section id="comments"><article><p>I liked this long text very much.</p>
</article></section></article><form><label>Name</label></form><footer>&copy; us</footer></body></html>"""


def test_main_text_leaves_out_everything_around_the_article(spark):
    assert main_text(PAGE) == "A & B First linked para. Second one"
    assert main_text("<p>Only\n a  paragraph.</p>") == "Only a paragraph."
    for head in ("<title>T</title><meta charset=utf-8><style>p{}</style>", "<title>T", ""):
        for end in ("</head><body>", "<body>"):
            assert main_text(f"<html><head>{head}{end}<p>Only a paragraph.</p>") == "Only a paragraph."
    assert main_text("<head><title>T</title><link rel=x><p>Only a paragraph.") == "Only a paragraph."
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"),
                                   (4, "u", "<p>" + "word " * 50_000, "x"), (5, "u", "<div <<p>>< a", "x")],
                                  "page_id long, url string, html string, text string")
    rows = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert rows[2].text == rows[3].text == "" and rows[2].n_chars == 0
    assert rows[4].n_chars == 249_999 and len(rows) == 5
    assert extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("wrapper", [
    '<div style="overflow:hidden">{}</div>', '<article style="overflow: hidden">{}</article>',
    '<div class="layout no-sidebar">{}</div>', '<div id="page" class="has-sidebar"><main>{}</main></div>',
    '<div class="post tag-news comments-open">{}</div>', '<div role="main" class="search-legal-news">{}</div>',
    '<form id="aspnetForm"><nav><a href=x>Home</a></nav>{}<footer>us</footer></form>'])
def test_wrappers_of_an_article_do_not_hide_it(wrapper):
    article = "<h1>News of the day</h1>" + "<p>A paragraph of the article that says things at some length.</p>" * 5
    assert main_text(f"<body>{wrapper.format(article)}</body>") == main_text(article) != ""
    for hidden in ('<p hidden>No</p>', '<p style="color:red; display: none">No</p>', '<p aria-hidden="true">No</p>'):
        assert main_text(f"<body>{wrapper.format(article + hidden)}</body>") == main_text(article)


def test_neighbours_outvote_a_doubtful_name():
    long, short = f"<p>{'The article goes on. ' * 8}</p>", '<p class="notice">Read on here.</p>'
    kept = page_blocks(f"<article>{long}{short}{long}</article>")[1]
    content, boilerplate = block_costs(kept, True)
    assert kept.text == "Read on here." and content < boilerplate
    assert "Read on here." in main_text(f"<article>{long}{short}{long}</article>")
    assert "Read on here." not in main_text(f"<article>{long}</article>{short}")


def test_long_and_broken_pages_take_little_time():
    paragraphs = "".join(f"<p>Some paragraph {i}.</p><div class=tags>x {i}</div>" for i in range(8000))
    started = time.perf_counter()
    for page in (paragraphs, "<a " * 100_000, "<div>" * 50_000 + "</p>" * 50_000, '<p class="' * 40_000):
        main_text(page)
    assert time.perf_counter() - started < 20


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(11)
    for _ in range(60):
        n = rng.randint(1, 7)
        costs = [(rng.randint(0, 9), rng.randint(0, 9)) for _ in range(n)]
        ties = [(rng.randrange(i), i, rng.randint(1, 5)) for i in range(1, n)]

        def cost(keep, costs=costs, ties=ties):
            return (sum(b if k else a for k, (a, b) in zip(keep, costs, strict=True))
                    + sum(w for a, b, w in ties if keep[a] != keep[b]))

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert abs(cost(minimum_cut(costs, ties)) - best) < 1e-6
