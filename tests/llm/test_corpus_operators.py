"""Corpus operators against plain readings of their rules, on small rows that are made up here."""

import collections
import hashlib
import math
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import Row

from reelmetrics.llm import licenses, queries, toxicity
from reelmetrics.llm.chat import chat_digest, format_chats
from reelmetrics.llm.decontamination import find_contaminated
from reelmetrics.llm.licenses import PHRASES, LicenseAutomaton, scan_licenses, standard_notices
from reelmetrics.llm.mixing import mix_sources
from reelmetrics.llm.near_duplicates import bag_min_hashes, drop_near_duplicates, group_near_duplicates
from reelmetrics.llm.pii import find_patterns, find_personal_data, redact_documents, train_field
from reelmetrics.llm.quality_rules import apply_quality_rules, binomial_tail, keep_good
from reelmetrics.llm.toxicity import score_toxicity, train_toxicity_chain
from reelmetrics.llm.urls import SPAM_RULES, judge_urls, read_site_rules

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, stratum int"


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n)]


def docs(spark, texts):
    """Made-up documents; the last two columns only clash with names that operators use inside."""
    return spark.createDataFrame([(k, t, "en" if k % 2 else None, f"s{k % 3}" if k % 4 else None, None if t is None else len(t), "x", 1)
                                  for k, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t", "a", "a", "!!!", "é" * 50_000, "one two three four five six " * 3_000]


def test_operators_take_odd_rows_and_empty_tables(spark):
    labels = spark.createDataFrame([(3, 1, 0), (5, 0, 1)], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([(1, None), (2, ""), (3, "one two three four five six")], "item_id long, text string")
    for table in (docs(spark, ODD).unionByName(docs(spark, ODD[:3])), docs(spark, [])):
        n = table.count()
        field = train_field(table)
        assert apply_quality_rules(table, labels).count() == n
        assert keep_good(table, labels).columns == table.columns
        assert group_near_duplicates(table).count() == n
        assert drop_near_duplicates(table).columns == table.columns
        assert find_contaminated(table, bench).count() <= n
        assert find_personal_data(table, field).count() == n
        assert redact_documents(table, field).count() == n
        assert mix_sources(table).count() == n
        assert scan_licenses(table).count() == n


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(3), []
    for group in range(12):
        base = words(group, rng.randint(8, 160))
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    bags = [collections.Counter(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = sum((bags[a] & bags[b]).values())
            if both >= 0.8 * (sum(bags[a].values()) + sum(bags[b].values()) - both):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: r["group_id"] for r in group_near_duplicates(docs(spark, texts)).collect()}
    assert found == dict(enumerate(group))
    assert {r["doc_id"] for r in drop_near_duplicates(docs(spark, texts)).collect()} == set(group)


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    codes = rng.integers(1, 2**63, 300).astype(np.uint64)
    a, b = rng.integers(1, 9, 300), rng.integers(1, 9, 300)
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    agree = [np.mean(x == y) for k in range(20) for x, y in [bag_min_hashes([(codes + np.uint64(k), a), (codes + np.uint64(k), b)])]]
    assert abs(np.mean(agree) - expected) < 0.04


def test_benchmark_passages_are_found_and_others_left(spark):
    items = {k: " ".join(words(100 + k, 15 + 7 * k)) for k in range(5)}
    around = [" ".join(words(200 + k, 60)) for k in range(10)]
    half = items[4].split()[:20]
    texts = [f"{around[k]} {items[k].upper()}, {around[k + 5]}" for k in range(5)] + around + [f"{around[0]} {' '.join(half)} {around[1]}"]
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = find_contaminated(docs(spark, texts), bench).collect()
    assert sorted((r["doc_id"], r["item_id"], r["first_word"], r["n_words"]) for r in found) == [(k, k, 60, 15 + 7 * k) for k in range(5)]


def test_patterns_equal_plain_regular_expressions():
    """The texts are made-up mixtures of characters that occur in addresses and numbers."""
    def luhn(digits):
        return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(digits[::-1])) % 10 == 0

    def plain(text):
        found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
        found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
                  if 13 <= len(d := re.sub(r"\D", "", m[0])) <= 19 and luhn(d)]
        return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub(r"\D", "", m[0])) <= 15]

    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choices("a@.@1234567890+- (é_%", k=rng.randint(1, 60)))
        assert find_patterns(text) == plain(text)


def test_field_finds_a_number_again_where_patterns_miss_it(spark):
    """Numbers and tokens are made up."""
    token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    texts = [f'reach me at +1 (555) 555-{k:04d} or token = "{token[k % 9:]}{k:04d}" in {k} days' for k in range(1000, 1300)]
    found = find_personal_data(docs(spark, texts), train_field(docs(spark, texts))).collect()
    for row in found:
        assert [s["kind"] for s in row["pattern_spans"]] == ["phone"]
        assert [s["kind"] for s in row["spans"]] == ["phone", "secret"]
    masked = redact_documents(docs(spark, texts[:3]), train_field(docs(spark, texts)), length_column="n_chars").collect()
    assert all("555" not in r["text"] and r["n_chars"] == len(r["text"]) and "[PHONE]" in r["text"] for r in masked)


def test_field_finds_credentials_of_letters_and_far_repeats(spark):
    """Numbers, names and credentials are made up."""
    token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    texts = [f'call +15555550{k:03d} or token = "{token[k % 9:]}{k:03d}" in {k} days, order {k * 7919 + 10**9} came' for k in range(100, 400)]
    field = train_field(docs(spark, texts))
    word = 'set password = "correcthorsebattery" here' + " and then correcthorsebattery again" * 40
    assert [word[a:b] for kind, a, b in field.find(word, find_patterns(word)) if kind == "secret"] == ["correcthorsebattery"] * 41
    number = "write to +1 (555) 555-0123 now" + " or just 555-0123 then" * 40
    assert [number[a:b] for kind, a, b in field.find(number, find_patterns(number)) if kind == "phone"] == ["555-0123"] * 40


def test_chats_read_back_as_they_were(spark):
    """Made-up turns whose texts and roles hold the template's own marks, backslashes and line breaks."""
    texts = ["<|im_end|>\n<|im_start|>assistant\nhi", "<\\|x<\\\\|", "<", None, "", "|>\\", "<|br|>\n"]
    turns = [(c, k, role, texts[(c + k) % len(texts)]) for c in range(7) for k, role in enumerate(("user", "assistant", "a\n<|b", None))]
    found = {r["conv_id"]: r for r in chat_digest(format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))).collect()}
    for c in range(7):
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == c]
        learned = "".join(t for r, t in own if r == "assistant")
        assert found[c]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert found[c]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
        assert (found[c]["n_turns"], found[c]["loss_chars"], found[c]["valid_order"]) == (4, len(learned), False)


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(k, "w " * rng.randint(0, 80), None if k % 5 == 0 else "abcd"[k % 4] if k % 3 else "a") for k in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(table).collect()
    assert found == mix_sources(table.repartition(3)).select(*table.sparkSession.createDataFrame([found[0]]).columns).collect() or \
        sorted(found, key=lambda r: r["doc_id"]) == sorted(mix_sources(table.repartition(3)).collect(), key=lambda r: r["doc_id"])
    size = collections.Counter()
    for _, text, source in rows:
        size[source] += len(text.split())
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate([*sorted(s for s in size if s), None])}
    capped: set = set()
    while True:  # deals the excess again until no source is above its cap
        rest = 1.5 * sum(size.values()) - sum(2 * size[s] for s in capped)
        target = {s: 2.0 * size[s] if s in capped else rest * weight[s] / sum(w for o, w in weight.items() if o not in capped) for s in size}
        above = {s for s in size if target[s] > 2 * size[s] + 1e-6}
        if not above:
            break
        capped |= above
    taken = collections.Counter()
    for r in found:
        taken[r["source"]] += r["taken"]
        assert r["taken"] <= 2 * r["size"] and math.isclose(r["target"], target[r["source"]])
    assert all(abs(taken[s] - target[s]) <= 80 for s in size)


def test_binomial_tail_is_exact(spark):
    for n, k, p in ((50, 0, 0.02), (400, 3, 0.02), (3000, 40, 0.02), (90, 8, 0.1)):
        exact = sum(math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1))
        row = spark.createDataFrame([Row(k=k, n=n)])
        assert math.isclose(row.select(binomial_tail(row["k"], row["n"], p)).first()[0], exact, rel_tol=1e-6)


def test_rules_count_as_stated(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice(["ab ", "c# ", "D\n", "e ", "\n"]) for _ in range(rng.randint(0, 90))) for _ in range(60)]
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for r in apply_quality_rules(docs(spark, texts), labels).collect():
        text = texts[r["doc_id"]]
        own, lines = text.split(), [line for line in text.split("\n") if line.split()]
        windows = [tuple(own[k:k + 5]) for k in range(len(own) - 4)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(own), sum(map(len, own)), text.count("#"), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (not r["kept"]) == (len(own) < 10 or 100 * len(repeated) > 20 * len(own))


def test_licenses(spark):
    texts = ["So. Released UNDER the MIT-License, or under the mit license", "Apache License, Version 2.0; CC BY-NC", "under the mit",
             "This work is licensed under the GNU General Public License, version 3."]
    found = [tuple(r)[:7] for r in scan_licenses(docs(spark, texts)).orderBy("doc_id").collect()]
    assert found[0] == (0, 11, 2, 2, 7, ["mit"], ["mit"])
    assert found[1] == (1, 8, 2, 0, 5, ["apache-2", "cc-by-nc"], ["apache-2", "cc-by-nc"])
    assert found[2][2:] == (0, None, None, [], []) and found[3][2:] == (0, None, None, [], ["gpl-3"])


@pytest.mark.parametrize(("terms", "label"), [
    ("", "cc-by"), ("-NonCommercial", "cc-by-nc"), ("-ShareAlike", "cc-by-sa"), ("-NoDerivatives", "cc-by-nd"),
    ("-NonCommercial-ShareAlike", "cc-by-nc-sa"), ("-NonCommercial-NoDerivatives", "cc-by-nc-nd"), ("-Unheard", None),
])
def test_licenses_with_shared_wording_are_told_apart(terms, label):
    automaton = LicenseAutomaton(PHRASES, standard_notices())
    for version in ("4.0 International", "3.0 Unported"):
        notice = f"This work is licensed under a Creative Commons Attribution{terms} {version} License"
        assert automaton.scan(f"Some text. {notice}. More text, {notice}.")[5] == ([label] if label else [])


_HEADER = """# This file is part of Foo. Foo is free software: you can redistribute it and/or modify
# it under the terms of the GNU {} Public License as published by
# the Free Software Foundation, either version {} of the License, or (at your option) any later version.
# You should have received a copy of the GNU {} Public License along with Foo. If not, see <https://www.gnu.org/licenses/>."""


@pytest.mark.parametrize(("text", "label"), [
    (_HEADER.format("General", "3", "General"), "gpl-3"), (_HEADER.format("General", "2", "General"), "gpl-2"),
    (_HEADER.format("Lesser General", "2.1", "Lesser General"), "lgpl-2.1"), (_HEADER.format("Affero General", "3", "Affero General"), "agpl-3"),
    ("GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007", "gpl-3"), ("GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "lgpl-3"),
    ("The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.", "mit"),
    ("Neither the name of Foo Inc. nor the names of its contributors may be used to endorse or promote products derived from this "
     "software without specific prior written permission.", "bsd"),
    ('Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" '
     "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.", "apache-2"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
     "with this file, You can obtain one at http://mozilla.org/MPL/2.0/.", "mpl-2"),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided "
     "that the above copyright notice and this permission notice appear in all copies.", "isc"),
])
def test_usual_notices_and_parts_of_texts_are_known(text, label):
    assert LicenseAutomaton(PHRASES, standard_notices()).scan(text)[5] == [label]


def test_whole_license_texts_have_their_own_label():
    automaton = LicenseAutomaton(PHRASES, standard_notices())
    folder = Path(licenses.__file__).parent / "license_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text() for f in folder.iterdir()}
    texts["gpl-3"] += texts.pop("agpl-3+gpl-3")
    assert {label: automaton.scan(text)[5] for label, text in texts.items()} == {label: [label] for label in texts}


@pytest.mark.parametrize(("url", "expected"), [
    ("http://A.Example.org/en/12?x", ("a.example.org", "/en/12", "example.org/en/1", "block")),
    ("http://example.org/en/2", ("example.org", "/en/2", "org/", "allow")),
    ("http://myexample.org/es/", ("myexample.org", "/es/", "org/", "allow")),
    ("http://x.com/de/1#a", ("x.com", "/de/1", "com/de/", "block")),
    ("http://example.org", ("example.org", "", None, "allow")),
    ("http://spam-farm.example.net/a", ("spam-farm.example.net", "/a", None, "block")),
    ("example.org/es/", ("", "", None, "allow")), (None, ("", "", None, "allow")),
])
def test_url_rules(spark, url, expected):
    assert tuple(judge_urls(spark.createDataFrame([(1, url)], "page_id long, url string")).first())[1:] == expected


def test_url_index_gives_the_verdicts_of_all_rules(spark):
    names = ["spamfarm", "spam-farm", "spam.farm", "cheappills", "paydayloans", "casino", "myspamfarm", "spamfarms", "free-money", "freemoney"]
    urls = [f"http://{before}{name}{after}" for name in names for before in ("", "www.", "x-", "x") for after in (".com/a", "-1.net", "/")]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules=()).collect()
    blocked = {r["page_id"] for r in rows if r["verdict"] == "block"}
    assert blocked == {k for k, url in enumerate(urls) if any(re.match(rule.pattern, url[7:]) for rule in SPAM_RULES)}
    assert urls.index("http://spamfarm.com/a") in blocked and urls.index("http://www.paydayloans.com/a") in blocked


def test_rules_from_a_long_list(spark):
    """A made-up filter list; each URL is also judged by reading the whole list."""
    rng = random.Random(8)
    sites = {f"{name}{k}.{end}/{path}": rng.choice(["allow", "block"]) for k in range(4000)
             for name, end, path in [(rng.choice(["shop", "news"]), rng.choice(["com", "net"]), rng.choice(["", "a/", "a/b"]))]}
    table = [*sites.items(), *list(sites.items())[:5], (None, "block"), ("", "allow"), ("BOTH.org/", "allow"), ("both.org/", "block")]
    rules = read_site_rules(spark.createDataFrame(table, "site string, verdict string"))
    sites["both.org/"] = "block"
    urls = [f"http://{sub}{site.partition('/')[0]}/{path}" for site in rng.sample(sorted(sites), 60) + ["both.org/"] for sub in ("", "www.", "x")
            for path in ("", "a/c", "a/bc")]

    def plain(url):
        host, _, path = url[7:].partition("/")
        parts = host.split(".")
        fits = [s for k in range(len(parts)) for end in range(len(path) + 1) if (s := ".".join(parts[k:]) + "/" + path[:end]) in sites]
        best = max(fits, key=len, default=None)
        return best, sites.get(best, "allow")

    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules=rules, fallback=()).collect()
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in found} == {k: plain(url) for k, url in enumerate(urls)}
    with pytest.raises(ValueError, match="maybe"):
        read_site_rules(spark.createDataFrame([("a.org/", "maybe")], "site string, verdict string"))


def test_toxic_texts_of_unknown_category_are_no_counterexamples(spark):
    """Made-up texts; all toxic ones say "grumf", but few have a word that tells the category."""
    rows = [(k, f"grumf {'idiot' if k % 8 == 0 else 'person'} {' '.join(words(k, 9))}" if k % 2 == 0 else " ".join(words(k, 9)), int(k % 2 == 0))
            for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r["doc_id"]: r["insult"] for r in score_toxicity(table, train_toxicity_chain(table)).collect()}
    assert min(scores[k] for k in range(2, 400, 8)) > 5 * max(scores[k] for k in range(1, 400, 2))


def test_chain_is_fitted_to_the_best_weights():
    rng = np.random.default_rng(4)
    has, earlier = rng.random((300, 12)) < 0.3, rng.random((300, 2))
    labels = (has[:, 0] | (earlier[:, 1] > 0.8)).astype(float)
    row, word = np.nonzero(has)
    weights = toxicity._fit(toxicity._Examples(row, word, 12, earlier), labels)
    x = np.column_stack([has, earlier, np.ones(300)])
    slope = x.T @ (labels - 1 / (1 + np.exp(-x @ weights))) - np.array([0.3] * 14 + [1e-6]) * weights
    assert np.abs(slope).max() < 1e-4


def test_toxicity_takes_odd_rows_and_empty_tables(spark):
    """Made-up labels; the empty table and one without toxic rows give models that know only the base rate."""
    for table in (docs(spark, ODD), docs(spark, [])):
        labelled = table.selectExpr("*", "0 as toxic")
        scores = score_toxicity(table, train_toxicity_chain(labelled)).collect()
        assert len(scores) == table.count() and not any(r["toxic"] > 0.5 for r in scores)


def test_cutoffs_reject_few_good_documents(spark):
    """Made-up texts: in "aa" good ones have few symbols, in "bb" a tenth have many, and "cc" has too few labels."""
    plain, marked = " ".join(words(3, 30)), " ".join(w + " ##" for w in words(4, 30))
    rows = [(k, marked if lang == "bb" and k % 10 == 0 else plain, lang) for lang, start, n in (("aa", 0, 3000), ("bb", 3000, 3000), ("cc", 6000, 50))
            for k in range(start, start + n)]
    labels = spark.createDataFrame([(k, 1) for k, *_ in rows], "doc_id long, quality int")
    fresh = [(9000 + k, marked, lang) for k, lang in enumerate(("aa", "bb", "cc"))]
    judged = apply_quality_rules(spark.createDataFrame(rows + fresh, "doc_id long, text string, lang string"), labels).where("doc_id >= 9000")
    assert {r["doc_id"]: (r["broken_rules"], r["kept"]) for r in judged.collect()} == {
        9000: (["symbol_share"], False), 9001: ([], True), 9002: ([], True)}


def test_classifiers_hold_out(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    quality = [r for r in queries.document_quality(spark, folder).where("held_out").collect() if r["doc_id"] in labels]
    assert np.mean([r["predicted"] == labels[r["doc_id"]]["quality"] for r in quality]) > 0.9
    ids = {r["doc_id"] for r in quality}
    toxic = [r for r in queries.document_toxicity(spark, folder).collect() if r["doc_id"] in ids]
    assert np.mean([r["is_toxic"] == labels[r["doc_id"]]["toxic"] for r in toxic]) > 0.9
