"""License detection with a positional index of the rarest words in license passages."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.llm.lines import ascii_lower

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A place is one number: the template's index in the upper bits, then its start, moved up by ``BEFORE`` as it may lie
#: before the text's first word.
TEMPLATE_BITS = 40
BEFORE = 1 << 20


class Template(NamedTuple):
    """A passage that marks a license, in lower-case words.

    Key phrases stand in square brackets. All of them must be there; the other words may differ.
    ``name`` marks a plain license name.
    """

    label: str
    passage: str
    name: bool = False

    @property
    def words(self) -> list[str]:
        return self.passage.replace("[", "").replace("]", "").split()

    @property
    def required(self) -> list[int]:
        """Places of the words in key phrases."""
        places, inside = [], False
        for at, word in enumerate(self.passage.split()):
            inside = inside or word.startswith("[")
            places += [at] * inside
            inside = inside and not word.endswith("]")
        return places


#: License names.
NAMES = (
    Template("mit", "[mit license]", name=True),
    Template("apache", "[apache license]", name=True),
    Template("gpl", "[general public license]", name=True),
)

#: Passages of notices and license texts. Long texts have several, so that an insertion hides only one of them.
PASSAGES = (
    Template("apache-2.0", "licensed under the [apache license version 2 0]"),
    Template("apache-2.0", "you may [not use this file except in compliance with the license]"),
    Template("gpl-2.0", "gnu [general public license version 2]"),
    Template("gpl-3.0", "gnu [general public license version 3]"),
    Template("gpl-2.0", "[either version 2 of the license or] at your option any later version"),
    Template("gpl-3.0", "[either version 3 of the license or] at your option any later version"),
    Template("lgpl", "gnu [lesser general public license]"),
    Template("lgpl", "gnu [library general public license]"),
    Template("agpl", "gnu [affero general public license]"),
    Template("gfdl", "gnu [free documentation license]"),
    Template("mpl-2.0", "subject to the terms of the [mozilla public license] v 2 0"),
    Template("mpl-1.1", "[mozilla public license version 1 1]"),
    Template("epl-1.0", "[eclipse public license v1 0]"),
    Template("epl-2.0", "[eclipse public license v 2 0]"),
    Template("cddl", "[common development and distribution license]"),
    Template("eupl", "[european union public licence]"),
    Template("cc0", "[creative commons zero]"),
    Template("cc0", "[cc0 1 0 universal]"),
    Template("cc-by-4.0", "licensed under [cc by 4 0]"),
    Template("cc-by-sa-4.0", "licensed under [cc by sa 4 0]"),
    Template("cc-by-nc-4.0", "licensed under [cc by nc 4 0]"),
    Template("cc-by-4.0", "[creative commons attribution 4 0 international]"),
    Template("cc-by-sa-4.0", "[creative commons attribution sharealike 4 0 international]"),
    Template("cc-by-nc-4.0", "[creative commons attribution noncommercial 4 0 international]"),
    Template("artistic-2.0", "[artistic license 2 0]"),
    Template("boost", "[boost software license version 1 0]"),
    Template("ofl-1.1", "[sil open font license version 1 1]"),
    Template("psf", "[python software foundation license]"),
    Template("openssl", "[developed by the openssl project]"),
    Template("unlicense", "this is [free and unencumbered software released into the public domain]"),
    Template("wtfpl", "[do what the fuck you want to public license]"),
    Template("zlib", "this software is [provided as is without any express or implied warranty] in no event will the authors be held liable"),
    Template("zlib", "[altered source versions must be plainly marked as such]"),
    Template("isc", "[permission to use copy modify] and or [distribute this software for any purpose] with or without fee is hereby granted"),
    Template("mit-text", "[permission is hereby granted free of charge] to any person [obtaining a copy] of this software"),
    Template("mit-text", "[the above copyright notice and this permission notice shall be included] in all copies"),
    Template("bsd-text", "[redistribution and use in source and binary forms] with or without modification [are permitted]"),
    Template("bsd-text", "[redistributions of source code must retain] the above copyright notice"),
    Template("bsd-3-clause", "[may be used to endorse or promote products derived from this software]"),
)

#: License identifiers from the public SPDX list, which source files name after "SPDX-License-Identifier:".
IDENTIFIERS = (
    "0BSD AFL-3.0 AGPL-3.0 Apache-1.1 Apache-2.0 APSL-2.0 Artistic-1.0 Artistic-2.0 BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause "
    "BSD-3-Clause BSD-4-Clause BSL-1.0 CC-BY-3.0 CC-BY-4.0 CC-BY-NC-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 CDDL-1.1 "
    "CECILL-2.1 CPL-1.0 ECL-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 HPND ISC LGPL-2.0 "
    "LGPL-2.1 LGPL-3.0 LPPL-1.3c MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL MS-RL MulanPSL-2.0 NCSA OFL-1.1 OpenSSL OSL-3.0 PostgreSQL "
    "PSF-2.0 Python-2.0 Ruby Unicode-3.0 Unlicense UPL-1.0 Vim W3C WTFPL Zlib ZPL-2.1"
).lower().split()

TEMPLATES = (
    *NAMES, *PASSAGES,
    *(Template(i, f"[spdx license identifier {i.replace('-', ' ').replace('.', ' ')}]") for i in IDENTIFIERS),
)


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(f"({WORD})"), F.lit(1))


def rarest_words(templates: Sequence[Template]) -> list[tuple[int, int]]:
    """For each template, the places of its two required words found in the fewest templates.

    Numbers come last, as all kinds of text hold them.
    """
    frequency = Counter(w for t in templates for w in set(t.words))

    def pair(t: Template) -> tuple[int, int]:
        ranked = sorted(t.required, key=lambda at: (t.words[at].isdigit(), frequency[t.words[at]], at))
        return ranked[0], ranked[min(1, len(ranked) - 1)]

    return [pair(t) for t in templates]


def postings(templates: Sequence[Template], places: Sequence[int]) -> tuple[list[str], Column]:
    """The words at the given place of each template, and a map from each word to the templates that it may start.

    Adding a word's position in a text to an entry gives the place where that template would start.
    """
    lists: dict[str, list[int]] = {}
    for n, (t, at) in enumerate(zip(templates, places)):
        lists.setdefault(t.words[at], []).append((n << TEMPLATE_BITS) + BEFORE - at)
    entries = [c for word, starts in lists.items() for c in (F.lit(word), F.array(*[F.lit(s).cast("bigint") for s in starts]))]
    return list(lists), F.create_map(*entries)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find license passages in each document, in one scan.

    Returns per input row: the id, ``n_words``, and ``found``, an array of (label, name, start, share): where
    each passage starts, in words from 0, and the share of the template's words found in their places.
    A text's rare license words are looked up in two indexes, of each template's rarest and second rarest
    required word. Places on which both agree are candidates, and count if every key phrase stands there.

    Null and empty texts have no words and nothing found. Repeated rows are scanned on their own, and an
    empty table gives an empty result.
    """
    first, second = zip(*rarest_words(templates))
    words_1, index_1 = postings(templates, first)
    words_2, index_2 = postings(templates, second)

    # Positions of the rare words only; everything after this works on these few places.
    scanned = docs.select(F.col(id_col), split_words(F.col(text_col)).alias("_words"))
    positions = F.when(F.size("_words") > 0, F.sequence(F.lit(0), F.size("_words") - 1))
    rare = F.filter(positions, lambda i: F.get("_words", i).isin(*{*words_1, *words_2}))
    scanned = scanned.select(id_col, "_words", F.size("_words").cast("long").alias("n_words"),
                             F.coalesce(rare, F.array().cast("array<int>")).alias("_rare"))

    def starts(index: Column) -> Column:
        hits = lambda i: F.transform(F.try_element_at(index, F.get("_words", i)), lambda entry: entry + i)
        return F.flatten(F.array_compact(F.transform("_rare", hits)))

    collection = F.array(*[F.struct(
        F.lit(t.label).alias("label"), F.lit(t.name).alias("name"), F.split(F.lit(" ".join(t.words)), " ").alias("words"),
        F.array(*map(F.lit, t.required)).alias("required"),
    ) for t in templates])

    def match(place: Column) -> Column:
        template = F.get(collection, F.shiftright(place, TEMPLATE_BITS).cast("int"))
        start = (place.bitwiseAND((1 << TEMPLATE_BITS) - 1) - BEFORE).cast("int")
        there = F.transform(template["words"], lambda word, at: F.get("_words", start + at).eqNullSafe(word))
        return F.struct(
            template["label"].alias("label"), template["name"].alias("name"), F.greatest(start, F.lit(0)).cast("long").alias("start"),
            (F.size(F.filter(there, lambda same: same)) / F.size(there)).alias("share"),
            F.forall(template["required"], lambda at: F.get(there, at)).alias("complete"),
        )

    places = scanned.select(id_col, "n_words", "_words", F.array_sort(F.array_intersect(starts(index_1), starts(index_2))).alias("_places"))
    found = F.filter(F.transform("_places", match), lambda m: m["complete"])
    return places.select(id_col, "n_words", F.transform(found, lambda m: m.dropFields("complete")).alias("found"))
