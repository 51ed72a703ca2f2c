"""License rules on texts that name licenses, and on texts that do not."""

import random
import re

from eventmart.llm import license_rules, license_scan

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def labels(text):
    scanner = license_scan._scanner(license_rules.RULES, license_rules.PHRASES)
    return [p[0] for p in scanner.scan(text)[1]]


def test_rules_name_common_licenses():
    for text, label in [
            ("Licensed under CC BY-NC 4.0.", "cc-by-nc-4"),
            ("Licensed under the Apache License, Version 2.0", "apache-2"),
            ("the GNU General Public License, version 3.", "gpl-3"),
            ("GNU LESSER General\nPublic License v2.1", "lgpl-2-1"),
            ("Distributed under the Boost Software License, Version 1.0.", "boost-1"),
            ("SPDX: GPL-2.0-or-later", "gpl-2-or-later"),
            ("SPDX: BSD-3-Clause", "bsd-3-clause"),
            ("https://creativecommons.org/licenses/by-sa/4.0/", "cc-by-sa"),
            ("Copyright 2020 Someone Ltd. All rights reserved.", "all-rights-reserved"),
            ("This is the MIT license", "mit")]:
        assert label in labels(text), text
    assert labels("She was licensed to drive; apaches and gnus ran by.") == []


def test_earlier_and_longer_matches_hide_what_they_contain():
    assert labels("GNU Affero General Public License, version 3") == ["agpl-3"]
    assert labels("under the MIT License") == ["mit"]


def test_every_rule_can_match():
    parsed = license_scan.parsed(license_rules.RULES)
    assert len(parsed) > 200
    for rule in parsed:
        always = rule.signature.pattern.decode().removesuffix("(?= )")
        while (less := re.sub(r"\([^()]*\)\?", "", always)) != always:
            always = less
        assert re.search(rf"\b{rule.keyword.decode()}\b", always), rule


def test_places_match_a_plain_search(table):
    rng = random.Random(2)
    parts = ["Under the MIT license", "Apache License, Version 2", "CC BY-NC",
             "cc", "by", "the", "é", "under", "license"]
    texts = [None, "", "...", "MIT", "x" * 70_000] + [
        " ".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(50)]
    rows = [(i, t, "old") for i, t in enumerate(texts)] + [(5, texts[5], "old")]
    found = license_scan.find_licenses(
        table(rows, "doc_id long, text string, licenses string")).collect()
    assert len(found) == len(rows)
    for r in found:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(),
                                        r.text or ""))
        want = [(label, i) for phrase, label in [
            ("under the mit license", "mit"), ("cc by nc", "cc-by-nc"),
            ("apache license version 2", "apache-2")]
            for i in range(len(words))
            if words[i:i + len(phrase.split())] == phrase.split()]
        assert r.n_words == len(words)
        assert sorted((p.label, p.first_word) for p in r.licenses
                      if p.phrase) == sorted(want)
        assert all(p.first_word <= p.last_word < len(words) for p in r.licenses)


def test_cover_keeps_only_intervals_outside_others():
    rng = random.Random(1)
    cover, kept = license_scan.Cover(), []
    for _ in range(500):
        a = rng.randrange(100)
        b = a + rng.randrange(20)
        assert cover.add(a, b) == (not any(x <= a and b <= y for x, y in kept))
        kept.append((a, b))
