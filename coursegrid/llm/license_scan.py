"""License notices in documents, as an exact set-similarity join.

A text block meets a template when it holds at least a given share of the
template's words.  Blocks are windows of twice the template's length that start
every template's length, so any passage as long as the template lies whole in
one of them.

Words are ordered by how often they occur in the corpus, rarest first.  A block
that meets the threshold must hold one of the template's first words in that
order (prefix filter), enough template words at all (length filter), and enough
words from the shared one onwards (positional filter).  What passes is counted
exactly, so no block is missed.

Licenses differ from one another in a word or two, such as their names and
versions.  A block that meets a notice must therefore also name its license."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Maps A-Z to a-z and all other ASCII but digits and a-z to a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words in ASCII lower case: runs of a-z, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


@dataclass(frozen=True)
class Template:
    """A notice to look for.  An `exact` one counts only where its words stand
    one after another; any other is met by a block with `containment` of them
    in which the pattern `name` is found, its words joined by single spaces."""

    label: str
    text: str
    name: str = ""
    containment: Fraction = Fraction(4, 5)
    exact: bool = False


def phrase(text: str, label: str) -> Template:
    return Template(label, text, containment=Fraction(1), exact=True)


def _version(name: str, number: int) -> str:
    """`name` with `number` as the first number behind it, or `version <number> of the` before it."""
    return rf"\b{name}(?: (?!v?\d)\S+)* v?{number}\b|\bv(?:ersion)? ?{number}(?: 0)? of the {name}\b"


def _license(name: str) -> str:
    return rf"\b{name} license\b|\bunder(?: the)? {name}\b"


def _free_software(work: str, gnu_license: str, version: str) -> Template:
    """The header that the Free Software Foundation asks for in each file."""
    text = f"this {work} is free software you can redistribute it and or modify it under the terms of the {gnu_license} as published by the free software foundation either version {version} of the license or at your option any later version"
    number = version.replace(".", " ")
    named = rf"\b{gnu_license} as published(?: \S+){{0,8}} version {number}(?! \d)"
    labels = {"gnu general public license": "gpl", "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl"}
    return Template(f"{labels[gnu_license]}-{version if '.' in version else version + '.0'}", text, named)


#: Licenses with a short identifier of the SPDX list, as written behind `SPDX-License-Identifier:`.
SPDX_IDS = """
Apache-2.0 MIT ISC BSD-2-Clause BSD-3-Clause GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 AGPL-3.0 MPL-2.0 EPL-2.0
CC-BY-4.0 CC-BY-SA-4.0 CC-BY-NC-4.0 CC0-1.0 Unlicense
""".split()


def _spdx(identifier: str) -> Template:
    words = " ".join(re.split("[-.]", identifier.lower()))
    return Template(identifier.lower(), f"spdx license identifier {words}", rf"\bspdx license identifier {words}\b")


def _title(label: str, text: str) -> Template:
    """A license's title, all of it and in this order."""
    return Template(label, text, rf"\b{text}\b", Fraction(1))


#: The sentences, titles and file headers by which common licenses are usually declared.
NOTICES = (
    *map(_spdx, SPDX_IDS),
    _title("mit", "mit license"),
    _title("isc", "isc license"),
    _title("apache-2.0", "apache license version 2 0"),
    _title("bsd-2-clause", "bsd 2 clause"),
    _title("bsd-3-clause", "bsd 3 clause"),
    _free_software("program", "gnu general public license", "2"),
    _free_software("program", "gnu general public license", "3"),
    _free_software("library", "gnu lesser general public license", "2.1"),
    _free_software("library", "gnu lesser general public license", "3"),
    _free_software("program", "gnu affero general public license", "3"),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
        "purpose with or without fee is hereby granted",
    ),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", _version("(?:gnu|the) general public license", 2)),
    Template("lgpl-3.0", "licensed under the gnu lesser general public license version 3", _version("lesser general public license", 3)),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4.0", _version("cc by sa", 4)),
    Template("cc-by-sa-4.0", "licensed under a creative commons attribution sharealike 4.0 international license", _version("attribution share ?alike", 4)),
    Template("apache-2.0", "licensed under the apache license version 2.0", _version("apache", 2)),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", _version("(?:gnu|the) general public license", 3)),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4.0", _version("by nc(?! sa| nd)", 4)),
    Template("cc-by-nc-4.0", "licensed under a creative commons attribution noncommercial 4.0 international license", _version("attribution non ?commercial(?! no| share)", 4)),
    Template("cc-by-4.0", "licensed under cc by 4.0", _version("cc by(?! nc| sa| nd)", 4)),
    Template("cc-by-4.0", "licensed under a creative commons attribution 4.0 international license", _version("attribution(?! no| share)", 4)),
    Template("mit", "released under the mit license", _license("mit")),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "associated documentation files",
    ),
    Template("bsd", "released under the bsd license", _license("bsd")),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "source (?:and|or) binary",
    ),
    Template("mpl-2.0", "licensed under the mozilla public license version 2.0", _version("mozilla public license", 2)),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v. 2.0", _version("mozilla public license", 2)),
)


def word_counts(documents: DataFrame, words: Iterable[bytes]) -> dict[bytes, int]:
    """Occurrences of the templates' words in all documents; one row per word
    reaches the driver."""
    wanted = frozenset(words)

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[bytes] = Counter()
        for frame in frames:
            for text in frame["text"]:
                total.update(filter(wanted.__contains__, words_of(text)))
        yield pd.DataFrame({"word": list(total.keys()), "n": list(total.values())})

    sums = documents.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row["word"]): row["n"] for row in sums.collect()}


class TemplateIndex:
    """The templates' prefixes as an inverted index."""

    def __init__(self, templates: Sequence[Template], counts: dict[bytes, int]):
        self._rank = {w: (counts.get(w, 0), w) for t in templates for w in words_of(t.text)}
        self._templates, self._prefix = [], defaultdict(list)
        for number, template in enumerate(templates):
            words = words_of(template.text)
            ordered = sorted(set(words), key=self._rank.__getitem__)
            needed = max(1, ceil(template.containment * len(ordered)))
            self._templates.append((template, words, frozenset(ordered), needed, re.compile(template.name.encode())))
            for position, word in enumerate(ordered[: len(ordered) - needed + 1]):
                self._prefix[word].append((number, position))

    def search(self, words: list[bytes]) -> list[tuple[Template, int, float]]:
        """(template, first word, share of the template's words) of every block
        that meets a template; for exact ones, of every place where it stands."""
        blocks: dict[tuple[int, int], int] = {}
        for at in [i for i, word in enumerate(words) if word in self._prefix]:
            for number, position in self._prefix[words[at]]:
                length = len(self._templates[number][1])
                for block in {at // length, max(at // length - 1, 0)}:
                    blocks[number, block] = min(position, blocks.get((number, block), position))
        found = []
        for (number, block), position in sorted(blocks.items()):
            template, phrase_words, token_set, needed, name = self._templates[number]
            length, start = len(phrase_words), block * len(phrase_words)
            held = sorted({w for w in words[start : start + 2 * length] if w in self._rank}, key=self._rank.__getitem__)
            if len(held) < needed:
                continue
            first = next(i for i, w in enumerate(held) if w in token_set)
            if min(len(token_set) - position, len(held) - first) < needed:
                continue
            overlap = len(token_set.intersection(held))
            if overlap < needed:
                continue
            if not template.exact:
                if name.search(b" ".join(words[start : start + 2 * length])):
                    found.append((template, start, overlap / len(token_set)))
                continue
            for at in range(start, min(start + length, len(words) - length + 1)):
                if words[at : at + length] == phrase_words:
                    found.append((template, at, 1.0))
        return found


def scan_licenses(documents: DataFrame, phrases: Sequence[Template], notices: Sequence[Template] = NOTICES) -> DataFrame:
    """One row per row of `documents` (doc_id, text).

    n_words; n_base, first_word and last_word: how often phrases stand in the
    text, and the first and last word at which one starts; base_labels: labels
    of those phrases; labels: these and those of the notices met; score: the
    largest share of a template found, 0 if none is met.  Labels are distinct,
    sorted and comma-joined.  A NULL text counts as empty.  Repeated rows are
    scanned alike, other columns ignored."""
    templates = [*phrases, *notices]
    index = TemplateIndex(templates, word_counts(documents, {w for t in templates for w in words_of(t.text)}))

    def scan(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                words = words_of(text)
                found = index.search(words)
                starts = [at for template, at, _ in found if template.exact]
                base = {template.label for template, _, _ in found if template.exact}
                labels = {template.label for template, _, _ in found}
                rows.append(
                    (doc_id, len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), max((share for _, _, share in found), default=0.0))
                )
            out = pd.DataFrame(rows, columns=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
            yield out.astype({"doc_id": "Int64", "first_word": "Int64", "last_word": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
