"""Text operators against plain Python, on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from tokenizers import Tokenizer

from masteraudit.llm import mixing, packing, page_text, quality, secret_scan, simhash, toxicity, transducer
from masteraudit.llm.tokenizing import TokenCounter, TokenIds, tokenizer_file

DOCS = "doc_id long, text string, source string, size string"
TEXTS = [
    None,
    "",
    " \n\t ",
    "It's 5 o'clock,  and\n\nall is well.",
    "naïve café — 東京 12,345 <|endoftext|> é   x",
    "a b c d e f g " * 400,
    "nospace" * 3000,
    "a b c d e f g " * 400,
]


def definition(name: str) -> str:
    return tokenizer_file(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 2}", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[3], (None, "no id", "s1", "clash")], DOCS)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_equal_the_tokenizers(name):
    tokenizer = Tokenizer.from_str(definition(name))
    for text in TEXTS[1:]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        if name.startswith("word"):
            found = TokenIds(definition(name))
            raw = found(text)
            assert [int.from_bytes(raw[i : i + found.width], "little") for i in range(0, len(raw), found.width)] == ids
        else:
            count = TokenCounter(definition(name))
            assert count(text) == len(ids)
            count.chunk = 7
            assert count(text[:3000]) == len(tokenizer.encode(text[:3000], add_special_tokens=False).ids)


def test_transducer_counts_words_as_the_tokenizer_does(monkeypatch):
    tokenizer = Tokenizer.from_str(definition("byte_bpe_50k.json"))
    monkeypatch.setattr(transducer, "KEPT", 5000)
    counter, rng = transducer.TokenTransducer(tokenizer), random.Random(3)
    tokens = sorted(tokenizer.get_vocab(with_added_tokens=False))
    letters = sorted({letter for token in tokens for letter in token})
    for parts in (tokens, letters, "aeinrst", "=-"):
        for _ in range(1000):
            word = "".join(rng.choices(parts, k=rng.randint(1, 12)))
            assert counter.count(word) == len(tokenizer.model.tokenize(word)), word
    assert counter.count("") == 0


@pytest.mark.parametrize("weights", [None, {"s1": 3, None: 1}])
def test_packing_holds_every_token_once_without_gaps(docs, weights):
    tokenizer = Tokenizer.from_str(definition("word_bpe_49k.json"))
    rows = packing.pack(docs, definition("word_bpe_49k.json"), 1, length=64, window_sequences=2, weights=weights).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for row in docs.distinct().collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
        whole = b"".join(i.to_bytes(4, "little") for i in ids)
        copies = 2 if row.doc_id == 3 else 1
        assert sum(len(b) for _, b in pieces[row.doc_id]) == copies * len(whole)
        assert all(whole[4 * start :].startswith(b) for start, b in pieces[row.doc_id])
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 64 or end & (end - 1) == 0


def test_mixing_reaches_targets_and_takes_whole_rows(spark):
    rows = [(i, "w " * (1 + i % 50), None if i % 5 == 0 else f"s{i % 4}", "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    taken = mixing.copies_to_take(docs).collect()
    assert max(r.copies for r in taken) <= 2
    words, target = Counter(), {}
    for r in taken:
        words[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(words[s] - t) <= 0.03 * t for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in taken))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in taken)


def test_simhash_groups_equal_comparing_all_pairs(spark, docs):
    near = [(100 + i, " ".join(f"w{j}" for j in range(400) if j != i * 9), "s", "x") for i in range(12)]
    docs = docs.unionByName(spark.createDataFrame(near, DOCS))
    found = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(docs).collect()}

    def plain(text: str) -> int:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if not words:
            return 0
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r.doc_id: plain(r.text) for r in docs.collect()}
    assert {(d, f & (1 << 64) - 1) for d, f in found} == set(prints.items())
    group = {d: d for d in prints if d is not None}
    for _ in group:
        for a in group:
            group[a] = min(group[b] for b in group if (prints[a] ^ prints[b]).bit_count() <= 3)
    assert all(found[d, f] == group[d] for d, f in found if d is not None)
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_page_text_keeps_the_article_and_drops_what_neighbours_share(spark):
    # Made-up pages.
    article = (
        "<head><title>t</title></head><nav>Menu</nav><article><h1>A &amp; B</h1><div class='ad'>Buy</div><p><b>One\n  two<br>"
        "three<p>Four<section id=comments><p>Nice!</section></article><footer>f</footer><script>x='</p>'</script>"
    )
    plain = "<body><div>Site name</div><p>{}</p><p>All rights</p>"
    rows = [
        (1, "http://h/a/1", article),
        (2, "http://h/a/2", article),
        (3, "http://i/b/1", plain.format("first text that is long enough")),
        (4, "http://i/b/2?x", plain.format("second text that is long enough")),
        (5, None, "just text"),
        (6, "http://h/", None),
    ]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == found[2] == "A & B\nOne two three\nFour"
    assert found[3] == "first text that is long enough" and found[4] == "second text that is long enough"
    assert found[5] == "just text" and found[6] == ""


def test_a_small_article_does_not_hide_the_text_beside_it():
    # Made-up pages.
    page, neighbour = (
        page_text.page_lines(f"<div>Site name</div><div>{story} is told here at length</div><article>Read more</article>")
        for story in ("One story", "Another story")
    )
    assert page_text.main_text(page, neighbour) == "One story is told here at length\nRead more"


@pytest.mark.parametrize(
    "html",
    [
        "<div class='layout no-sidebar'>{}</div>",
        "<form><div id=page class=sidebar>{}</div></form>",
        "<article><header class=article-header>{}</header></article>",
        "<div class=sidebar><article>{}</article></div><div class='wide ad'>Buy</div>",
        "<template><article>Empty form</article></template>{}",
    ],
)
def test_wrappers_do_not_hide_the_text_they_hold(html):
    # Made-up pages.
    story = "<article>One story</article>"
    assert page_text.page_lines(html.format(story)).lines == ["One story"]


BOXES = {
    "cookie-notice": "We use cookies",
    "newsletterSignup": "Get our letter",
    "user-comments": "Great read, {}",
    "related_posts": "More on {}",
    "site-footer": "All rights",
    "top AdSlot": "Buy {}",
}


@pytest.mark.parametrize("holder", ["article", "div class=story", "div class='content-with-sidebar'"])
@pytest.mark.parametrize("within", [True, False])
def test_boxes_with_longer_names_go_inside_and_beside_the_story(spark, holder, within):
    # Made-up pages: every box is in the story's element or after it, and some differ from page to page.
    rows, wanted = [], {}
    for i, name in enumerate(("Rain", "Snow", "Wind")):
        boxes = "".join(f'<div class="{c}"><p>{text.format(name)}</p></div>' for c, text in BOXES.items())
        story = f"<h1>{name}</h1><p>{name} is told here</p>{boxes if within else ''}"
        rows.append((i, f"http://site/{name}", f"<{holder}>{story}</{holder.split()[0]}>{'' if within else boxes}"))
        wanted[i] = f"{name}\n{name} is told here"
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.extract_text(pages).collect()} == wanted


def test_a_marked_name_does_not_hide_the_headline_or_most_of_the_text():
    # Made-up pages.
    assert page_text.page_lines("<div class=banner-story><h1>Flood</h1><p>It rained</p></div>").lines == ["Flood", "It rained"]
    assert page_text.page_lines("<div class=notice-board><p>A long story of the town</div><p>Short").lines == ["A long story of the town", "Short"]
    assert page_text.page_lines("<article>Short<div class=user-comments>A much longer comment</div></article>").lines == ["Short"]


def test_copies_keep_their_text_and_long_templates_go():
    # Made-up pages.
    template = "<p>A notice that is much longer than any story on this site</p>" * 3
    stories = ["One", "One", "One", "Two", "Three, seen 5 times", "Three, seen 5 times<p>again"]
    rows = [("h", f"/{i}", text, page_text.page_lines(f"{template}<p>{text}")) for i, text in enumerate(stories)]
    found = [text for _, text in page_text.texts(rows)]
    assert found == ["One", "One", "One", "Two", "Three, seen 5 times", "Three, seen 5 times\nagain"]
    assert [text for _, text in page_text.texts(rows[:2])] == ["\n".join(rows[0][-1].lines)] * 2


def test_page_text_is_the_same_for_any_number_of_partitions(spark):
    # Made-up pages, some of them copies of the one before.
    rows = [(i, f"http://h{i // 25}/{i:03}", f"<p>Site {i // 25}</p><p>Part {i // 5}</p><p>Story {i - i % 4 % 3}</p>") for i in range(60)]
    pages = spark.createDataFrame([*rows, (None, "http://h1/030", "<p>Site 1</p><p>Other</p>")], "page_id long, url string, html string")
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for parts in (1, 7, 40):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            found.append(sorted(page_text.extract_text(pages).collect(), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found[0]) == 61 and found[0] == found[1] == found[2]
    assert not any("Site" in row.text for row in found[0])


def test_classifiers_learn_held_out_documents(spark):
    # Made-up texts: bad ones repeat a word, toxic ones hold made-up insults.
    rows, labels = [], []
    for i in range(600):
        words = [f"word{(i * 7 + j * j) % 97}" for j in range(30)]
        bad, toxic = i % 4 == 0, i % 5 == 0
        text = " ".join(["same"] * 30 if bad else words) + (" Fiend, zounds!" if toxic else "")
        rows.append((i, text))
        labels.append((i, int(not bad), int(toxic)))
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([*labels, (None, None, None)], "doc_id long, quality int, toxic int")
    scores = quality.scored(docs, quality.fit(docs, labels)).where(quality.held_out()).collect()
    assert scores and all((r.score >= 0.7) == (r.doc_id % 4 != 0) for r in scores)
    graded = toxicity.graded(docs, toxicity.fit(docs, labels)).where("doc_id is not null").collect()
    assert all(r.is_toxic == (r.doc_id % 5 == 0) for r in graded)
    nothing = labels.where("false")
    assert quality.scored(docs, quality.fit(docs, nothing)).agg({"score": "max"}).first()[0] == 0.5
    assert toxicity.graded(docs, toxicity.fit(docs, nothing)).where("is_toxic").count() == 0


def test_secrets_are_redacted_and_other_numbers_stay(spark):
    # Made-up credentials and made-up harmless numbers.
    key = [f"{xxhash.xxh64_hexdigest(str(i))}{xxhash.xxh64_hexdigest(str(-i - 1))}" for i in range(60)]
    rows = [(i, f'set token = "{k}" now') for i, k in enumerate(key)]
    rows += [(100 + i, f"call {10**15 + i * 7919} or some.person{i}@mail.example.com today") for i in range(60)]
    docs = spark.createDataFrame([*rows, (200, None), (201, "")], "doc_id long, text string")
    forest = secret_scan.fit(secret_scan.labelled_findings(docs))
    assert {r.doc_id for r in secret_scan.secrets(docs, forest).collect()} == set(range(60))
    clean = {r.doc_id: r.text for r in secret_scan.redacted(docs, forest).collect()}
    assert clean[0] == 'set token = "[secret]" now' and clean[100] == rows[60][1] and clean[200] is None


@pytest.mark.parametrize("form", ["API_TOKEN={}", "see https://h.example.com/v1?api_key={}&page=2 there"])
def test_secrets_without_space_or_quote_keep_their_name(spark, form):
    # Made-up credentials and made-up harmless numbers.
    rows = [(i, form.format(xxhash.xxh64_hexdigest(str(i)))) for i in range(60)]
    rows += [(100 + i, f"call {10**15 + i * 7919} today") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    forest = secret_scan.fit(secret_scan.labelled_findings(docs))
    clean = {r.doc_id: r.text for r in secret_scan.redacted(docs, forest).collect()}
    assert all(clean[i] == (form.format("[secret]") if i < 100 else text) for i, text in rows)


@pytest.mark.parametrize("name", ["accessKey", "access-key", "access_key", "apiKey", "private_key", "password", "auth"])
def test_every_credential_name_makes_its_value_a_candidate(name):
    # Made-up credential.
    (found,) = secret_scan.candidates(f'{name} = "hunterab"')
    assert (found.length, found.features[-3:]) == (8, [1.0, 0.0, 1.0])


def test_code_and_prose_stay_and_real_tokens_go(spark):
    # Made-up credentials and ordinary lines of code.
    code = [
        'password = request.form.get("password")',
        "token: Optional[str] = None",
        "password=${DB_PASSWORD}",
        "The secret: everybody knew it.",
        "auth = settings.AUTH_BACKEND",
        "secret = '{{ vault_secret }}'",
    ]
    tokens = [f"{i * 7919 + 104729:x}Qz{i * 31 + 1000003:x}" for i in range(60)]
    rows = [(i, f'token = "{t}"') for i, t in enumerate(tokens)] + [(100 + i, f"order {10**17 + i} came, {t}") for i, t in enumerate(code * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in secret_scan.redacted(docs, secret_scan.fit(secret_scan.labelled_findings(docs))).collect()}
    assert all(clean[i] == ('token = "[secret]"' if i < 100 else text) for i, text in rows)
