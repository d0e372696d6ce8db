"""License detection by ordered signature rules.

Each license has one regular expression per form in which texts refer to it by name, and
there are signatures of their own for short names, links, notices and characteristic sentences
of the license texts. A rule runs only on texts that hold its keyword. Where detections overlap, one that lies within
the interval of another of at least its priority is suppressed, so that "Apache License,
Version 2.0" is one license and not two.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases whose words stand next to each other, and the label that each gives.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Label (also its SPDX identifier in lower case): keyword, pattern of the license's name.
LICENSES = {
    "0bsd": ("bsd", r"(?:zero[- ]clause bsd|bsd zero clause)"), "afl-3.0": ("academic free", r"academic free license(?: v?\.? ?3(?:\.0)?)?"),
    "agpl-3.0": ("affero", r"(?:gnu )?affero general public license"), "apache-1.1": ("apache", r"apache (?:software )?license,? (?:version |v)?1\.1"),
    "apache-2.0": ("apache", r"apache (?:software )?license,? (?:version |v)?2(?:\.0)?"), "apsl-2.0": ("apple public", r"apple public source license"),
    "artistic-2.0": ("artistic", r"artistic license"), "bsd-2-clause": ("bsd", r"(?:simplified|freebsd|(?:2|two)[- ]clause) bsd|bsd (?:2|two)[- ]clause"),
    "bsd-3-clause": ("bsd", r"(?:new|modified|revised|(?:3|three)[- ]clause) bsd|bsd (?:3|three)[- ]clause"),
    "bsd-4-clause": ("bsd", r"(?:original|(?:4|four)[- ]clause) bsd|bsd (?:4|four)[- ]clause"), "bsl-1.0": ("boost", r"boost software license"),
    "cc-by-4.0": ("attribution", r"creative commons attribution(?: 4\.0)?(?: international)?(?![- ](?:non|share|no))"),
    "cc-by-sa-4.0": ("attribution", r"creative commons attribution[- ]share[- ]?alike"),
    "cc-by-nc-4.0": ("attribution", r"creative commons attribution[- ]non[- ]?commercial(?![- ](?:share|no))"),
    "cc-by-nc-sa-4.0": ("attribution", r"creative commons attribution[- ]non[- ]?commercial[- ]share[- ]?alike"),
    "cc-by-nd-4.0": ("attribution", r"creative commons attribution[- ]no[- ]?deriv(?:ative)?s?"), "cc0-1.0": ("cc0", r"cc0(?: 1\.0)?(?: universal)?"),
    "cddl-1.0": ("common development", r"common development and distribution license"), "cecill-2.1": ("cecill", r"cecill(?:-2\.1)?"),
    "cpl-1.0": ("common public", r"common public license"), "ecl-2.0": ("educational community", r"educational community license"),
    "epl-1.0": ("eclipse", r"eclipse public license,?(?: -)? (?:version |v)?1\.0"), "epl-2.0": ("eclipse", r"eclipse public license(?:,?(?: -)? (?:version |v)?2\.0)?"),
    "eupl-1.2": ("european union", r"european union public licen[cs]e"), "gfdl-1.3": ("free documentation", r"gnu free documentation license"),
    "gpl-2.0": ("general public", r"(?:gnu )?general public license,? (?:version |v)2(?:\.0)?"),
    "gpl-3.0": ("general public", r"(?:gnu )?general public license,? (?:version |v)3(?:\.0)?"), "isc": ("isc", r"isc license"),
    "lgpl-2.1": ("lesser general", r"(?:gnu )?lesser general public license,? (?:version |v)2\.1"),
    "lgpl-3.0": ("lesser general", r"(?:gnu )?lesser general public license(?:,? (?:version |v)3(?:\.0)?)?"),
    "lppl-1.3c": ("latex project", r"latex project public license"), "mit": ("mit", r"(?:mit|expat) license"), "mpl-1.1": ("mozilla", r"mozilla public license,? (?:version |v)?1\.1"),
    "mpl-2.0": ("mozilla", r"mozilla public license(?:,? (?:version |v)?2\.0)?"), "ms-pl": ("microsoft public", r"microsoft public license"),
    "ms-rl": ("microsoft reciprocal", r"microsoft reciprocal license"), "mulanpsl-2.0": ("mulan", r"mulan permissive software license"),
    "ncsa": ("ncsa", r"(?:university of illinois/)?ncsa open source license"), "odbl-1.0": ("open database", r"open database license"),
    "odc-by-1.0": ("open data commons", r"open data commons attribution license"), "ofl-1.1": ("open font", r"(?:sil )?open font license"),
    "osl-3.0": ("open software license", r"open software license"), "pddl-1.0": ("public domain dedication", r"public domain dedication and license"),
    "php-3.01": ("php", r"php license"), "postgresql": ("postgresql", r"postgresql licen[cs]e"), "psf-2.0": ("python", r"python software foundation license"),
    "qpl-1.0": ("q public", r"q public license"), "unlicense": ("unlicense", r"unlicense"), "upl-1.0": ("universal permissive", r"universal permissive license"),
    "vim": ("vim", r"vim license"), "w3c": ("w3c", r"w3c software (?:notice and )?license"), "wtfpl": ("wtfpl", r"wtfpl"), "zlib": ("zlib", r"zlib(?:/libpng)? license"),
    "zpl-2.1": ("zope", r"zope public license"),
}
# Forms in which a license is referred to, by priority, with the certainty of each.
FORMS = (
    (r"spdx-license-identifier:[ \t(]*{spdx}(?:-only|-or-later|\+)?(?![\w.-])", 1.0),
    (r"(?:licen[cs]ed|released|distributed|available|provided)(?: to you)? under (?:the )?(?:terms of )?(?:the )?{name}(?!\w)", 0.95),
    (r"(?:opensource|spdx)\.org/licen[cs]es?/{spdx}(?![\w-])", 0.9),
    (r"(?m:^[ \t]*(?:the )?{name}[ \t]*$)", 0.85),
    (r"(?<!\w){name}(?!\w)", 0.7),
)
PHRASE_CERTAINTY = 0.6

# Creative Commons licenses by the terms in their short names and links.
CREATIVE_COMMONS = ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")
# Label, keyword, pattern: short names, which need no further word around them.
SHORT_NAMES = [
    *((f"cc-{terms}-4.0", "cc", rf"(?<!\w)cc[- ]{terms.replace('-', '[- ]')}(?:[- ]4\.0)?(?![- ](?:nc|nd|sa)(?!\w))(?![\w])(?![- ]?[123]\.)")
      for terms in CREATIVE_COMMONS),
    ("agpl-3.0", "agpl", r"(?<!\w)agpl(?:[- ]?v?3(?:\.0)?)?(?:\+|-only|-or-later)?(?!\w)"),
    ("gpl-2.0", "gpl", r"(?<!\w)(?:gnu )?gpl[- ]?v?2(?:\.0)?(?:\+|-only|-or-later)?(?!\w)"),
    ("gpl-3.0", "gpl", r"(?<!\w)(?:gnu )?gpl[- ]?v?3(?:\.0)?(?:\+|-only|-or-later)?(?!\w)"),
    ("lgpl-2.1", "lgpl", r"(?<!\w)(?:gnu )?lgpl[- ]?v?2(?:\.1)?(?:\+|-only|-or-later)?(?!\w)"),
    ("lgpl-3.0", "lgpl", r"(?<!\w)(?:gnu )?lgpl(?:[- ]?v?3(?:\.0)?)?(?:\+|-only|-or-later)?(?![\w-])"),
    ("mpl-2.0", "mpl", r"(?<!\w)mpl[- ]?v?2(?:\.0)?(?!\w)"), ("epl-2.0", "epl", r"(?<!\w)epl[- ]?v?2(?:\.0)?(?!\w)"),
    ("bsd-3-clause", "bsd", r"(?<!clause.)(?<!simplified.)(?<!original.)(?<![\w-])bsd(?:[- ]style)? license(?!\w)"),
]
# Label, keyword, pattern: addresses of license texts.
LINKS = [
    *((f"cc-{terms}-4.0", "creativecommons.org", rf"creativecommons\.org/licenses/{terms}/4\.0") for terms in CREATIVE_COMMONS),
    ("cc0-1.0", "creativecommons.org", r"creativecommons\.org/publicdomain/zero/1\.0"),
    ("apache-2.0", "apache.org", r"apache\.org/licenses/license-2\.0"), ("mpl-2.0", "mozilla.org", r"mozilla\.org/(?:en-us/)?mpl/2\.0"),
    ("gpl-3.0", "gnu.org", r"gnu\.org/licenses/gpl(?:-3\.0)?(?:\.\w+)?(?![\w-])"), ("gpl-2.0", "gnu.org", r"gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0"),
    ("agpl-3.0", "gnu.org", r"gnu\.org/licenses/agpl"), ("lgpl-3.0", "gnu.org", r"gnu\.org/licenses/lgpl(?:-3\.0)?(?:\.\w+)?(?![\w-])"),
    ("unlicense", "unlicense.org", r"(?<![\w-])unlicense\.org"), ("ofl-1.1", "sil.org", r"(?:scripts\.sil\.org/ofl|openfontlicense\.org)"),
]
# Label, keyword, pattern: sentences that stand in one license text only.
SENTENCES = [
    ("mit", "hereby granted", r"permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("isc", "and/or distribute", r"permission to use, copy, modify,? and/or distribute this software for any purpose with or without fee"),
    ("bsd-3-clause", "endorse or promote", r"neither the names? of .{1,200}? may be used to endorse or promote products"),
    ("bsd-2-clause", "source and binary", r"redistribution and use in source and binary forms(?!(?s:.{0,3000})endorse or promote products)"),
    ("apache-2.0", "compliance with the license", r"you may not use this file except in compliance with the license"),
    ("gpl-3.0", "copyleft license for", r"the gnu general public license is a free, copyleft license for software"),
    ("mpl-2.0", "source code form", r"this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("zlib", "as-is", r"this software is provided ['\"]as-is['\"], without any express or implied warranty\. in no event will the authors"),
    ("bsl-1.0", "machine-executable", r"machine-executable object code generated by a source language processor"),
    ("wtfpl", "what the", r"you just do what the fuck you want to"),
    ("cc0-1.0", "waive", r"has waived all copyright and related or neighbou?ring rights"),
]
# Signatures with the priority and certainty that they share with a form of names.
SIGNATURES = ((LINKS, 2), (SENTENCES, 1), (SHORT_NAMES, 4))


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: bytes
    pattern: re.Pattern
    priority: int
    certainty: float


def _compiled(pattern: str) -> re.Pattern:
    """A pattern over bytes in which a space outside brackets is any white space."""
    return re.compile(re.sub(r"\[[^\]]*\]| ", lambda m: r"\s+" if m[0] == " " else m[0], pattern).encode())


def _rules() -> list[Rule]:
    """Every form of every license, and all signatures, by priority."""
    signatures = [Rule(label, keyword.encode(), _compiled(pattern), priority, FORMS[priority][1])
                  for rules, priority in SIGNATURES for label, keyword, pattern in rules]
    named = [Rule(label, (label if "{spdx}" in pattern else keyword).encode(),
                 _compiled(pattern.format(spdx=re.escape(label), name=f"(?:{name})")), priority, certainty)
            for priority, (pattern, certainty) in enumerate(FORMS) for label, (keyword, name) in LICENSES.items()]
    return sorted(named + signatures, key=lambda rule: rule.priority)


RULES = _rules()
# Without one of these no rule can match, which most texts are done with.
HINTS = (b"licen", b"cc0", b"creative commons", b"wtfpl", b"cecill", b"bsd", b"cc by", b"cc-by", b"creativecommons", b"gpl", b"mpl", b"epl",
         *sorted({keyword.encode() for _, keyword, _ in SENTENCES}))

# Words are runs of digits, letters and all that is not ASCII.
WORD = rb"0-9a-z\x80-\xff"
PHRASE_PATTERNS = [(re.compile(rb"(?<![%b])%b(?![%b])" % (WORD, (rb"[^%b]+" % WORD).join(phrase.encode().split()), WORD)), label,
                    phrase.split()[1].encode()) for phrase, label in PHRASES.items()]
IN_WORD = np.array([48 <= b < 58 or 97 <= b < 123 or b >= 128 for b in range(256)])


def detections(text: bytes) -> list[tuple[int, int, Rule]]:
    """Start, end and rule of each license reference in a lower-case text, none within another."""
    if not any(hint in text for hint in HINTS):
        return []
    found = [(m.start(), m.end(), rule) for rule in RULES if rule.keyword in text for m in rule.pattern.finditer(text)]
    # From left to right and wide to narrow, only the widest end so far of each priority can hold the next one.
    ends, kept = [-1] * len(FORMS), []
    for start, end, rule in sorted(found, key=lambda d: (d[0], -d[1], d[2].priority)):
        if max(ends[:rule.priority + 1]) < end:
            kept.append((start, end, rule))
            ends[rule.priority] = end
    return kept


def scan_text(text: str | None) -> tuple:
    lower = (text or "").encode("utf-8", "replace").lower()
    in_word = IN_WORD[np.frombuffer(lower, "u1")]
    starts = in_word.copy()
    starts[1:] &= ~in_word[:-1]
    places = [(m.start(), label) for pattern, label, word in PHRASE_PATTERNS if word in lower for m in pattern.finditer(lower)]
    found = detections(lower)
    base = {label for _, label in places}
    order = [int(np.count_nonzero(starts[:at])) for at in (min(places)[0], max(places)[0])] if places else [None, None]
    score = max([rule.certainty for _, _, rule in found] + [PHRASE_CERTAINTY] * bool(places), default=0.0)
    return (int(np.count_nonzero(starts)), len(places), *order, ",".join(sorted(base)),
            ",".join(sorted(base | {rule.label for _, _, rule in found})), score)


COLUMNS = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, its words, places of PHRASES, labels and their certainty.

    first_word and last_word are the numbers of the words at which the first and the last
    phrase start. Null and empty texts have no words and no labels; repeated rows are scanned
    alike; other columns are ignored; no rows give no rows.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([scan_text(text) for text in batch["text"]], columns=COLUMNS)
            found.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield found.astype({"first_word": "Int64", "last_word": "Int64"})

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(scan, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, "
                                   "first_word long, last_word long, base_labels string, labels string, score double")
