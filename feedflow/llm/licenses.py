"""Licence recognition by known sentences, with built-in functions only.

Texts are cut into sentences, each is normalised and looked up among known
licence sentences, and the sequence of identifiers found is matched against
rules that name the identifiers of a licence in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm.texts import read_table

# Licence sentences in normal form: lower case, letters and digits only, single spaces.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-header": "licensed under the apache license version 2 0 the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "free-program": "this program is free software",
    "free-library": "this library is free software",
    "gpl-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "lgpl-terms": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation",
    "agpl-terms": "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation",
    "version-2": "either version 2 of the license or at your option any later version",
    "version-2.1": "either version 2 1 of the license or at your option any later version",
    "version-3": "either version 3 of the license or at your option any later version",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "unlicense": "this is free and unencumbered software released into the public domain",
}

# What a notice ("licensed under ...", "released under ...", an SPDX line) may call a licence, in normal form.
NAMES = {
    "MIT": ["mit license", "mit"],
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache 2 0 license", "apache 2 0"],
    "GPL-2.0": ["gnu general public license version 2", "gnu gpl v2", "gpl v2", "gpl 2 0", "gpl 2 0 only", "gpl 2 0 or later"],
    "GPL-3.0": ["gnu general public license version 3", "gnu gpl v3", "gpl v3", "gpl 3 0", "gpl 3 0 only", "gpl 3 0 or later"],
    "LGPL-2.1": ["gnu lesser general public license version 2 1", "lgpl v2 1", "lgpl 2 1", "lgpl 2 1 only", "lgpl 2 1 or later"],
    "LGPL-3.0": ["gnu lesser general public license version 3", "lgpl v3", "lgpl 3 0", "lgpl 3 0 only", "lgpl 3 0 or later"],
    "AGPL-3.0": ["gnu affero general public license version 3", "agpl v3", "agpl 3 0", "agpl 3 0 only", "agpl 3 0 or later"],
    "BSD-2-Clause": ["bsd 2 clause license", "bsd 2 clause", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "bsd 3 clause", "new bsd license"],
    "ISC": ["isc license", "isc"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license 2 0", "mpl 2 0"],
    "Unlicense": ["unlicense"],
    "CC0-1.0": ["cc0 1 0", "cc0"],
    "CC-BY-4.0": ["cc by 4 0", "creative commons attribution 4 0 international license"],
    "CC-BY-SA-4.0": ["cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"],
    "CC-BY-NC-4.0": ["cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"],
    "CC-BY-ND-4.0": ["cc by nd 4 0", "creative commons attribution noderivatives 4 0 international license"],
}

# Sentence identifiers that make up a licence, in order; other sentences may stand between
# them, but not between two in one string.
RULES = {
    "MIT": ["mit-grant", "mit-notice", "as-is"],
    "ISC": ["isc-grant"],
    "BSD-3-Clause": ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"],
    "BSD-2-Clause": ["bsd-grant", "bsd-source", "bsd-binary"],
    "Apache-2.0": ["apache-header", "apache-comply"],
    "GPL-2.0": ["free-program", "gpl-terms version-2"],
    "GPL-3.0": ["free-program", "gpl-terms version-3"],
    "LGPL-2.1": ["free-library", "lgpl-terms version-2.1"],
    "LGPL-3.0": ["free-library", "lgpl-terms version-3"],
    "AGPL-3.0": ["free-program", "agpl-terms version-3"],
    "MPL-2.0": ["mpl-2"],
    "Unlicense": ["unlicense"],
}

# Every known sentence and notice comes with one of these; other texts need no cutting.
MARKERS = r"(?i)licen[sc]e|permission|copyright|redistribut|warrant|free software|public domain|under\s"
NOTICE = (r"^(?:(?:this|the) (?:work|software|project|program|code|file|text|document|content) is |all content is )?"
          r"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of the )?|^spdx license identifier ")
# The holder in the last BSD clause may have any name, and one like "Example Inc." ends the sentence early.
HOLDER = r"^neither the names? of (?:.* )?(?=nor the names of )"
# A full stop, colon or semicolon before white space, but not in "v. 2.0"; and the comma that
# some notices have where others have a semicolon, "Foundation, either version 3".
SENTENCE_END = r"(?<!Identifier)(?!(?<=\b[vV])\.\s+[0-9])[.:;]\s+|,(?=[\s*#/;%-]+either\s)"
# A line without words, apart from comment marks.
PARAGRAPH_END = r"\n[\s*#/;%-]*\n"


def sentence_ids(text: Column, boundary: str) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    known = {s: i for i, s in SENTENCES.items()}
    known |= {f"notice {n}": f"notice:{i}" for i, names in NAMES.items() for n in names}
    table = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])

    def identifier(sentence: Column) -> Column:
        plain = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
        return F.coalesce(F.try_element_at(table, plain),
                          F.try_element_at(table, F.regexp_replace(plain, NOTICE, "notice ")),
                          F.try_element_at(table, F.regexp_replace(plain, HOLDER, "")))

    return F.filter(F.transform(F.split(text, boundary), identifier), lambda i: i.isNotNull())


def complete_rules(ids: Column) -> Column:
    """Names of the rules whose identifiers occur in order, found in one pass that counts each rule's matched ones."""
    rules = F.array(*[F.array(*map(F.lit, rule)) for rule in RULES.values()])
    names = F.array(*map(F.lit, RULES))

    def step(matched: Column, at: Column) -> Column:
        def grown(n: Column, rule: Column) -> Column:
            wanted = F.get(F.get(rules, rule), n)
            return n + F.coalesce((wanted == at["one"]) | (wanted == at["two"]), F.lit(False)).cast("int")
        return F.transform(matched, grown)

    found = F.transform(ids, lambda i, at: F.struct(i.alias("one"), F.concat_ws(" ", F.get(ids, at - 1), i).alias("two")))
    matched = F.aggregate(found, F.array_repeat(F.lit(0), len(RULES)), step)
    return F.array_compact(F.transform(matched, lambda n, rule: F.when(n == F.size(F.get(rules, rule)), F.get(names, rule))))


def recognise_licenses(docs: DataFrame) -> DataFrame:
    """Adds ``sentence_ids`` and ``licenses`` (sorted, without repeats) to documents.

    Sentences end at a full stop, colon or semicolon before white space. Lines may
    break a sentence or end it, so texts are read both ways; ``sentence_ids`` lists
    those found in whole sentences and then those found in lines. The longest BSD
    rule that fits wins. Null and empty texts have no licence. Existing columns of
    these names are replaced.
    """
    none = F.array().cast("array<string>")
    marked = F.col("text").rlike(MARKERS)
    docs = docs.withColumns({
        "by_sentence": F.when(marked, sentence_ids(F.col("text"), f"{SENTENCE_END}|{PARAGRAPH_END}")).otherwise(none),
        "by_line": F.when(marked, sentence_ids(F.col("text"), f"{SENTENCE_END}|\\n")).otherwise(none)})
    named = [F.transform(F.filter(ids, lambda i: i.startswith("notice:")), lambda i: F.substr(i, F.lit(8)))
             for ids in ("by_sentence", "by_line")]
    ruled = [complete_rules(F.col(ids)) for ids in ("by_sentence", "by_line")]
    three = F.array_contains(F.concat(*ruled), "BSD-3-Clause")
    found = F.array_distinct(F.concat(*named, *ruled))
    found = F.when(three, F.array_remove(found, "BSD-2-Clause")).otherwise(found)
    return docs.withColumns({"sentence_ids": F.array_distinct(F.concat("by_sentence", "by_line")),
                             "licenses": F.array_sort(found)}).drop("by_sentence", "by_line")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every document's recognised licences and the licence sentences behind them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return recognise_licenses(docs).select(
        "doc_id", F.size("sentence_ids").cast("long").alias("n_sentences"), "sentence_ids", "licenses")
