"""License notices in documents, by ordered signature rules.

Texts become lower-case words, so punctuation and line breaks never hide a notice.
Signatures of license texts and file headers come first, so texts that don't name their
license are known too. Then every license has name patterns; each is combined with the
wordings in which notices use them, from the most to the least telling. Names without a
version come last. A rule only runs on texts that hold its keyword. Where detections overlap, one that lies within a
longer one is dropped, and of two with the same words the earlier wording's stays.
Everything is built-in SQL expressions on single rows: no shuffle, no Python.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters between words: ASCII other than digits and letters.
BREAKS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Label, keyword that any of its notices holds, and the pattern of its name in words.
LICENSES = (
    ("afl-3", "academic free", "academic free license(?: version)? v?3(?: 0)?"),
    ("agpl-3", "gpl|affero", "(?:gnu )?(?:affero general public license|agpl)(?: version)? ?v?3(?: 0)?"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)? v?1 1"),
    ("apache-2", "apache", "apache(?: software)?(?: license)?(?: version)? v?2(?: 0)?"),
    ("artistic-2", "artistic", "artistic license(?: version)? v?2(?: 0)?"),
    ("beerware", "beer", "beer ?ware license"),
    ("bsd-2-clause", "bsd", "(?:simplified|freebsd|2 clause|two clause) bsd(?: license)?|bsd 2 clause"),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised|3 clause|three clause) bsd(?: license)?|bsd 3 clause"),
    ("bsl-1", "boost", "boost software license(?: version)?(?: v?1(?: 0)?)?"),
    ("cc-by", "cc|commons", "(?:cc by|creative commons attribution)(?: international)?(?: [1-4] [05])?"),
    ("cc-by-nc", "cc|commons", "(?:cc by nc|creative commons attribution non ?commercial)(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc|commons", "(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s)(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc|commons", "(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [1-4] [05])?"),
    ("cc-by-nd", "cc|commons", "(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s)(?: [1-4] [05])?"),
    ("cc-by-sa", "cc|commons", "(?:cc by sa|creative commons attribution share ?alike)(?: [1-4] [05])?"),
    ("cc0", "cc0|commons", "(?:cc0|creative commons zero)(?: 1 0)?"),
    ("cddl-1", "cddl|common development", "(?:cddl|common development and distribution license)(?: version)?(?: 1 [01])?"),
    ("ecl-2", "educational", "educational community license(?: version)? 2(?: 0)?"),
    ("epl-1", "epl|eclipse", "(?:epl|eclipse public license)(?: version)? v?1(?: 0)?"),
    ("epl-2", "epl|eclipse", "(?:epl|eclipse public license)(?: version)? v?2(?: 0)?"),
    ("eupl-1.2", "eupl|european union", "(?:eupl|european union public license)(?: version)?(?: v?1 2)?"),
    ("gfdl", "gfdl|free documentation", "(?:gfdl|gnu free documentation license)(?: version)?(?: 1 [1-3])?"),
    ("gpl-2", "gpl|general public", "(?:gnu )?(?:gpl|general public license)(?: version)? ?v?2(?: 0)?"),
    ("gpl-3", "gpl|general public", "(?:gnu )?(?:gpl|general public license)(?: version)? ?v?3(?: 0)?"),
    ("isc", "isc", "isc license"),
    ("lgpl-2.1", "lgpl|lesser", "(?:gnu )?(?:lgpl|lesser general public license)(?: version)? ?v?2 1"),
    ("lgpl-3", "lgpl|lesser", "(?:gnu )?(?:lgpl|lesser general public license)(?: version)? ?v?3(?: 0)?"),
    ("mit", "mit|expat", "(?:mit|expat)(?: x11)? license"),
    ("mpl-1.1", "mpl|mozilla", "(?:mpl|mozilla public license)(?: version)? v?1 1"),
    ("mpl-2", "mpl|mozilla", "(?:mpl|mozilla public license)(?: version)? v?2(?: 0)?"),
    ("ms-pl", "microsoft|ms pl", "microsoft public license|ms pl"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa open source license"),
    ("odbl-1", "odbl|open database", "(?:odbl|open database license)(?: version)?(?: v?1(?: 0)?)?"),
    ("ofl-1.1", "ofl|open font", "(?:sil )?(?:ofl|open font license)(?: version)?(?: 1 1)?"),
    ("osl-3", "open software", "open software license(?: version)? v?3(?: 0)?"),
    ("postgresql", "postgresql", "postgresql license"),
    ("psf-2", "python|psf", "(?:python software foundation|psf) license(?: version)?(?: 2)?"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl|do what the", "wtfpl|do what the [a-z]+ you want to public license"),
    ("zlib", "zlib", "zlib(?: libpng)? license"),
)
#: Sentences of license texts and file headers: label, keyword, pattern in words, and how sure a detection is.
SIGNATURES = (
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of (?:this|the) software", 1.0),
    ("bsl-1", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy", 1.0),
    ("isc", "hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted", 1.0),
    ("postgresql", "hereby granted", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted", 1.0),
    ("json", "good not evil", "the software shall be used for good not evil", 1.0),
    ("bsd-4-clause", "advertising materials", "all advertising materials mentioning features or use of this software must display", 1.0),
    ("bsd-3-clause", "endorse or promote", "neither the names? of (?:[^ ]+ ){1,12}?n?or the names of (?:its|their|the) contributors may be used to endorse or promote", 1.0),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms(?: with or without modification)? are permitted", 0.95),
    ("apache-2", "unless required by applicable law", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis", 0.98),
    ("apache-1.1", "apache software foundation", "this product includes software developed by the apache software foundation", 0.8),
    ("openssl", "openssl", "this product includes software developed by the openssl project", 0.95),
    ("gpl-2", "general public", "gnu general public license as published by the free software foundation either version 2", 1.0),
    ("gpl-3", "general public", "gnu general public license as published by the free software foundation either version 3", 1.0),
    ("lgpl-2", "library general", "gnu library general public license as published by the free software foundation either version 2", 1.0),
    ("lgpl-2.1", "lesser", "gnu lesser general public license as published by the free software foundation either version 2 1", 1.0),
    ("lgpl-3", "lesser", "gnu lesser general public license as published by the free software foundation either version 3", 1.0),
    ("agpl-3", "affero", "gnu affero general public license as published by the free software foundation either version 3", 1.0),
    ("mpl-1.1", "mozilla", "the contents of this file are subject to the mozilla public license version 1 1", 1.0),
    ("mpl-2", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0", 1.0),
    ("zlib", "altered source", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software", 1.0),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain", 1.0),
    ("cc0", "neighboring rights", "waived all copyright and related or neighboring rights", 0.98),
    ("wtfpl", "changing it is allowed", "verbatim or modified copies of this license document and changing it is allowed as long as the name is changed", 1.0),
    ("ofl-1.1", "font software", "font software is licensed under the sil open font license version 1 1", 1.0),
    ("proprietary", "prohibited", "unauthorized copying of this file via any medium is strictly prohibited", 0.95),
    ("proprietary", "proprietary", "(?:confidential and proprietary|proprietary and confidential)", 0.7),
    ("non-commercial", "commercial", "(?:free )?for non ?commercial use only", 0.7),
)
#: Names without a version, and licenses that have none.
UNVERSIONED = (
    ("agpl", "affero|agpl", "(?:gnu )?affero general public license|agpl", 0.55),
    ("apache", "apache", "apache(?: software)? license", 0.55),
    ("artistic", "artistic", "artistic license", 0.5),
    ("bsd", "bsd", "bsd(?: style)? license", 0.55),
    ("busl", "business source", "business source license", 0.6),
    ("cc", "commons", "creative commons license", 0.5),
    ("commons-clause", "commons clause", "commons clause license condition", 0.6),
    ("elastic", "elastic", "elastic license", 0.6),
    ("epl", "eclipse", "eclipse public license", 0.55),
    ("gpl", "gpl|general public", "(?:gnu )?general public license|gnu gpl|gpl license", 0.55),
    ("lgpl", "lgpl|lesser", "(?:gnu )?lesser general public license|lgpl", 0.55),
    ("mpl", "mozilla", "mozilla public license", 0.55),
    ("sspl", "server side public", "server side public license", 0.6),
)
#: Wordings, from the most telling, and how sure each makes a detection.
WORDINGS = (
    ("spdx license identifier {}", 1.0),
    ("(?:is |are )?(?:dual )?licen[cs]ed (?:to you )?under (?:the )?(?:terms of )?(?:the )?(?:{})", 0.98),
    ("(?:released|distributed|published|available|provided) under (?:the )?(?:terms of )?(?:the )?(?:{})", 0.95),
    ("(?:subject to|governed by) (?:the )?(?:terms of )?(?:the )?(?:{})", 0.9),
    ("under (?:the )?(?:terms of )?(?:the )?(?:{})", 0.85),
    ("licen[cs]e (?:is )?(?:the )?(?:{})", 0.8),
    ("(?:{})", 0.6),
)
#: Notices that name no license.
GENERAL = (
    ("all-rights-reserved", "rights reserved", "all rights reserved", 0.7),
    ("public-domain", "public domain", "(?:released|dedicated|placed) (?:in|to|into) the public domain", 0.8),
)
#: Phrases whose places are counted, and their labels.
PHRASES = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))
#: Any notice holds one of these; other texts are not looked at more closely.
HINTS = ("licen", "reserved", "domain", "commons", "cc0", "gpl", "wtfpl", "spdx", "cddl", "eupl", "gfdl", "odbl", "apache",
         "bsd", "mpl", "epl", "ofl", "hereby", "redistribution", "unencumbered", "advertising", "endorse", "altered", "waived", "evil",
         "openssl", "prohibited", "proprietary", "noncommercial")
SPACED_HINTS = "cc +by|ms +pl|non +commercial"


def rules() -> list[tuple[str, str, str, int, float]]:
    """Label, keyword, pattern, priority and sureness of all rules, in order of priority."""
    found = [(label, keyword, wording.replace("{}", pattern), sure)
             for wording, sure in WORDINGS for label, keyword, pattern in LICENSES]
    return [(label, keyword, f" (?:{pattern})(?= )", order, sure)
            for order, (label, keyword, pattern, sure) in enumerate([*SIGNATURES, *found, *GENERAL, *UNVERSIONED])]


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _places(words: Column, pattern: Column) -> Column:
    """First word and end of each match; each word of ``words`` follows one space."""
    matches, between = F.regexp_extract_all(words, pattern, F.lit(0)), F.split(words, pattern, -1)
    none = F.struct(F.lit(0).cast("long").alias("end"), F.expr("array()").cast("array<struct<start:long,end:long>>").alias("found"))

    def add(state: Column, pair: Column) -> Column:
        start = state["end"] + _spaces(pair["between"])
        end = start + _spaces(pair["match"])
        return F.struct(end.alias("end"), F.array_append(
            state["found"], F.struct(start.alias("start"), end.alias("end"))).alias("found"))

    pairs = F.arrays_zip(matches.alias("match"), F.slice(between, F.lit(1), F.size(matches)).alias("between"))
    return F.when(F.size(matches) > 0, F.aggregate(pairs, none, add, lambda state: state["found"])).otherwise(none["found"])


def scan(docs: DataFrame) -> DataFrame:
    """License notices of each row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, ``phrases`` (label, start, end of each place of a counted
    phrase) and ``notices`` (label, start, end, sure; in words from 0, the end not
    included). Null and empty texts have no words and empty lists; every row is kept.
    """
    names = ("label", "keyword", "pattern", "priority", "sure")
    table = F.from_json(F.lit(json.dumps([dict(zip(names, rule, strict=True)) for rule in rules()])),
                        "array<struct<label:string,keyword:string,pattern:string,priority:int,sure:double>>")
    plain = F.col("plain")
    hinted = plain.rlike(SPACED_HINTS)
    for hint in HINTS:
        hinted = hinted | F.contains(plain, F.lit(hint))
    docs = (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.translate(F.coalesce("text", F.lit("")), UPPER + BREAKS, UPPER.lower() + " " * len(BREAKS)).alias("plain"))
            .select("doc_id", F.regexp_count(plain, F.lit("[^ ]+")).cast("long").alias("n_words"),
                    F.when(hinted, F.concat(F.lit(" "), F.trim(F.regexp_replace(plain, " +", " ")), F.lit(" "))).alias("words")))

    def detect(rule: Column) -> Column:
        return F.transform(_places(F.col("words"), rule["pattern"]), lambda x: F.struct(
            rule["label"].alias("label"), x["start"].alias("start"), x["end"].alias("end"),
            rule["priority"].alias("priority"), rule["sure"].alias("sure")))

    fitting = F.filter(table, lambda r: F.exists(F.split(r["keyword"], r"\|"), lambda k: F.contains(F.col("words"), k)))
    def labelled(label: str, phrase: str) -> Column:
        return F.transform(_places(F.col("words"), F.lit(f" {phrase}(?= )")), lambda x: F.struct(
            F.lit(label).alias("label"), x["start"].alias("start"), x["end"].alias("end")))

    phrases = F.concat(*[labelled(*phrase) for phrase in PHRASES])
    found = docs.withColumn("phrases", F.when(F.col("words").isNotNull(), phrases)).withColumn(
        "all", F.when(F.col("words").isNotNull(), F.flatten(F.transform(fitting, detect))))

    def hidden(x: Column) -> Column:
        size = x["end"] - x["start"]
        return F.exists("all", lambda o: (o["start"] <= x["start"]) & (o["end"] >= x["end"]) & (
            (o["end"] - o["start"] > size) | (o["priority"] < x["priority"])))

    kept = F.transform(F.filter("all", lambda x: ~hidden(x)), lambda x: F.struct(
        x["label"].alias("label"), x["start"].alias("start"), x["end"].alias("end"), x["sure"].alias("sure")))
    none = F.expr("array()")
    return found.select("doc_id", "n_words",
                        F.coalesce("phrases", none.cast("array<struct<label:string,start:long,end:long>>")).alias("phrases"),
                        F.coalesce(kept, none.cast("array<struct<label:string,start:long,end:long,sure:double>>")).alias("notices"))
