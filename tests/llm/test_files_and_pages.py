"""Round trips of token files and archives, and main text of pages made up for the test."""

from __future__ import annotations

import io
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kestrel.llm import html_text, token_files, warc
from kestrel.llm.runtime import shared_folder


def test_any_token_can_be_read_alone():
    ids = np.random.default_rng(1).choice([3, 255, 256, 65_535, 65_536, 2 ** 31], 3000).astype(np.uint32)
    out = io.BytesIO()
    token_files.write_token_file(out, ids, [None, 4, 4], np.array([0, 5, 2999]))
    file = token_files.TokenFile(out)
    assert (file.tokens() == ids).all() and [file.token(i) for i in range(0, 3000, 7)] == ids[::7].tolist()
    assert file.documents()["doc_id"].isna().tolist() == [True, False, False]
    with pytest.raises(IndexError):
        file.token(3000)


def test_token_files_equal_direct_encoding(spark):
    path = token_files.tokenizer_path()
    texts = [(5, "a  b\n c"), (3, None), (4, ""), (9, "Ünïcode, don't  stop.\t\n x" * 50), (9, "again"), (1, " lead"), (2, "end ")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = token_files.read_tokens(token_files.write_tokens(docs, path, 2, shared_folder(spark, "test"), tokens_per_file=40)).collect()
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    for row in sorted(got, key=lambda r: r.start):
        assert row.start == start
        start += row.n_tokens
    for doc_id, text in texts:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        want.append((doc_id, len(ids), zlib.crc32(ids.tobytes())))
    assert sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == sorted(want)
    assert [r.doc_id for r in sorted(got, key=lambda r: r.start)] == sorted(i for i, _ in texts)


def test_pieces_met_again_are_not_encoded_again(monkeypatch):
    tokenizer = token_files.CachingTokenizer(token_files.tokenizer_path(), most_pieces=800)
    learnt, learn = [], tokenizer.learn
    monkeypatch.setattr(tokenizer, "learn", lambda hashes, pieces: (learnt.append(len(pieces)), learn(hashes, pieces)))
    # Made-up texts: English endings, mixed white space, and characters that are encoded whole.
    texts = ["it's  'll we've\n\n x' 's''t\t", "", " \x85\xa0 '", "Ünïcode 中文\n 12 a1", "smile \U0001F600 end", "\uFFFF 's", *(f"word{i:x}" * 2 for i in range(900))]
    for batch in (texts, texts, [t[::-1] for t in texts], texts):
        for text, ids in zip(batch, tokenizer.encode(batch), strict=True):
            assert ids.tolist() == tokenizer.encode_whole(text).tolist()
    assert len(learnt) == 3   # not for the second batch, but for the last, as the third had filled the table
    monkeypatch.setattr(token_files, "mix", lambda x: x * 0)   # every piece has the same hash
    assert [i.tolist() for i in tokenizer.encode(texts[:4])] == [tokenizer.encode_whole(t).tolist() for t in texts[:4]]


def test_archive_round_trip_in_small_ranges(spark):
    long = "<p>same</p>" * 20
    rows = [(3, "http://a/\r\n x", long), (1, None, long), (1, "http://a/", long), (2, "u", "short"), (4, "u", "short"), (5, "u", None),
            (6, "u", os.urandom(40_000).hex() + "\x1f\x8b\x08"), (None, "u", "no id")]
    archives = warc.write_archives(warc.plan_records(spark.createDataFrame(rows, "page_id long, url string, html string")), shared_folder(spark, "test"))
    for split in (700, 1 << 20):
        got = warc.read_archives(archives, split).collect()
        assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0, r.payload_bytes) for r in got) == sorted(
            (i or 0, "revisit" if i == 3 else "response", 1 if i == 3 else 0, len((html or "").encode())) for i, _, html in rows)


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("just &lt;text&gt;", "just <text>"), ("<p>one<p>two <b>x</b>y", "one\ntwo xy"), ("<![odd <p>x", "x"),
    ("<nav>menu</nav><article><h1>T</h1><p>a&nbsp; b<br>c</p><aside>no</aside><div class='comments'>no</div></article><footer>f</footer>", "T\na b c"),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_dense_subtree_without_an_article_element():
    links = "".join(f"<li><a href='#'>link {i}</a></li>" for i in range(30))
    body = "".join(f"<p>{'some words ' * 30}{i}</p>" for i in range(5))
    html = f"<body><div><ul>{links}</ul></div><div><div>{body}</div></div><div><a href='#'>terms</a> <a href='#'>help</a></div></body>"
    text = html_text.main_text(html)
    assert text.count("\n") == 4 and "link" not in text and "terms" not in text


def test_text_of_a_page_inside_one_form():
    words = "some words " * 40
    controls = "<select><option>no</option></select><button>no</button><textarea>no</textarea>"
    for text in (f"<article><p>{words}</p></article>", f"<h1>Title</h1><p>{words}</p>", f"<div><p>{words}</p><p>{words}</p></div>"):
        got = html_text.main_text(f"<body><form id='aspnetForm'>{controls}<div>{text}</div></form><p>outside</p></body>")
        assert words.strip() in got and "no" not in got.split()
    assert html_text.main_text(f"<article><p>{words}</p><form>Your name <input></form></article>") == words.strip()


def test_sections_of_an_article_named_like_boilerplate():
    words = ("some words " * 20).strip()
    kept = (f"<section id='related-work'><h2>Related</h2><p>{words}</p></section><h2 id='social-impact'>Impact</h2>"
            f"<div id='header-files'><h3>Header files</h3><p>One short line.</p></div><div class='notice'><p>{words}</p></div>")
    links = "<a href='#'>other page</a> " * 20
    dropped = (f"<div id='related'><h2>Related</h2>{links}</div><div class='share'>Share</div><div class='ad-box'>{words}</div>"
               f"<section id='comments'><h2>Comments</h2><p>{words}</p></section><div class='newsletter' hidden>{words}</div>")
    got = html_text.main_text(f"<article><h1>Title</h1>{kept}{dropped}</article>")
    assert got.split("\n") == ["Title", "Related", words, "Impact", "Header files", "One short line.", words]


WORDS = ("some words " * 60).strip()
LINKS = "<ul>" + "<li><a href='#'>a link</a></li>" * 20 + "</ul>"


@pytest.mark.parametrize("html, text", [
    (f"<body>{LINKS}<div class='story-with-sidebar'><p>{WORDS}</p></div></body>", WORDS),
    (f"<body><div id='menu-recipes'><p>short text</p></div></body>", "short text"),
    (f"<body class='has-sidebar'><div class='has-sidebar'><div id='menu-recipes'><p>{WORDS}</p><p>{WORDS}</p></div></div>{LINKS}</body>", f"{WORDS}\n{WORDS}"),
    (f"<body><div><p>{WORDS}</p></div><div class='sidebar'><p>{WORDS}</p><p>{WORDS}</p></div></body>", WORDS),
    ("First line<br>Second line", "First line Second line"),
    ("just text", "just text"),
    (f"<body><article><p>One {WORDS}</p></article><article><p>Two {WORDS}</p></article><article><a href='#'>teaser</a></article></body>",
     f"One {WORDS}\nTwo {WORDS}"),
    (f"<body>Loose text<div><p>{WORDS}</p><p>{WORDS}</p></div><p>The end.</p></body>", f"Loose text\n{WORDS}\n{WORDS}\nThe end."),
])
def test_text_without_a_marked_article(html, text):
    assert html_text.main_text(html) == text


def test_pipeline_stages_keep_the_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == docs.columns
    result = corpus_pipeline.run(spark, root)
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and result.count() > 0
