"""License notices in texts, by ordered signature rules.

Texts are compared as words: runs of digits, letters and characters beyond ASCII, in lower
case. Every license has a name and a short form, and there is a rule for each way of citing it,
from a machine-readable tag to the mere name. Others know the characteristic sentences of the
license texts and of their standard headers, which need not name the license. A rule is a regular expression over words,
tried only where its keyword occurs. Of overlapping finds, one that lies within a find of a
stronger way of citing is dropped. Everything here is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scamsieve.llm import tables
from scamsieve.llm.tables import stored

# Plain phrases and their labels, found wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

V = "(?: version| v)? "
# Label; keyword and expression of the name; keyword and expression of the short form.
LICENSES = [
    ("gpl-1.0", "general public", f"gnu general public licen[cs]e{V}1(?: 0)?", "gpl", "gpl ?v?1(?: 0)?"),
    ("gpl-2.0", "general public", f"gnu general public licen[cs]e{V}2(?: 0)?", "gpl", "gpl ?v?2(?: 0)?"),
    ("gpl-3.0", "general public", f"gnu general public licen[cs]e{V}3(?: 0)?", "gpl", "gpl ?v?3(?: 0)?"),
    ("lgpl-2.0", "library general", "gnu library general public licen[cs]e", "lgpl", "lgpl ?v?2(?: 0)?"),
    ("lgpl-2.1", "lesser general", f"gnu lesser general public licen[cs]e{V}2 1", "lgpl", "lgpl ?v?2 1"),
    ("lgpl-3.0", "lesser general", f"gnu lesser general public licen[cs]e{V}3(?: 0)?", "lgpl", "lgpl ?v?3(?: 0)?"),
    ("agpl-3.0", "affero", "gnu affero general public licen[cs]e", "agpl", "agpl ?v?3(?: 0)?"),
    ("gfdl-1.3", "free documentation", "gnu free documentation licen[cs]e", "gfdl", "gfdl(?: 1 [123])?"),
    ("apache-1.1", "apache", f"apache (?:software )?licen[cs]e{V}1 1", "apache", "apache 1 1"),
    ("apache-2.0", "apache", f"apache (?:software )?licen[cs]e{V}2(?: 0)?", "apache", "apache 2(?: 0)?"),
    ("mit", "mit", "mit licen[cs]e", "mit", "(?:mit|mit x11|x11 mit)"),
    ("mit-0", "no attribution", "mit no attribution(?: licen[cs]e)?", "mit 0", "mit 0"),
    ("x11", "x11", "x11 licen[cs]e", "x11", "x11"),
    ("bsd-2-clause", "bsd", "(?:simplified|freebsd|2 clause|two clause) bsd licen[cs]e", "bsd", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", "(?:new|revised|modified|3 clause|three clause) bsd licen[cs]e", "bsd", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", "(?:original|old|4 clause|four clause) bsd licen[cs]e", "bsd", "bsd 4 clause"),
    ("0bsd", "zero clause", "zero clause bsd(?: licen[cs]e)?", "0bsd", "0bsd"),
    ("isc", "isc", "isc licen[cs]e", "isc", "isc"),
    ("mpl-1.1", "mozilla", f"mozilla public licen[cs]e{V}1 1", "mpl", "mpl ?v?1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public licen[cs]e{V}2(?: 0)?", "mpl", "mpl ?v?2(?: 0)?"),
    ("epl-1.0", "eclipse", f"eclipse public licen[cs]e{V}1(?: 0)?", "epl", "epl ?v?1(?: 0)?"),
    ("epl-2.0", "eclipse", f"eclipse public licen[cs]e{V}2(?: 0)?", "epl", "epl ?v?2(?: 0)?"),
    ("cddl-1.0", "common development", "common development and distribution licen[cs]e", "cddl", "cddl(?: 1 [01])?"),
    ("cpl-1.0", "common public", "common public licen[cs]e", "cpl", "cpl 1 0"),
    ("eupl-1.2", "european union", "european union public licen[cs]e", "eupl", "eupl(?: 1 [12])?"),
    ("artistic-2.0", "artistic", f"artistic licen[cs]e{V}2(?: 0)?", "artistic", "artistic 2(?: 0)?"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e", "zlib", "zlib"),
    ("bsl-1.0", "boost", "boost software licen[cs]e", "bsl", "bsl 1 0"),
    ("unlicense", "unlicense", "the unlicense", "unlicense", "unlicense"),
    ("openssl", "openssl", "openssl licen[cs]e", "openssl", "openssl"),
    ("python-2.0", "python", "python software foundation licen[cs]e", "psf", "psf 2(?: 0)?"),
    ("ofl-1.1", "open font", "sil open font licen[cs]e", "ofl", "ofl(?: 1 [01])?"),
    ("odbl-1.0", "database", "open (?:data commons open )?database licen[cs]e", "odbl", "odbl(?: 1 0)?"),
    ("cc0-1.0", "creative commons", "creative commons (?:zero|cc0)", "cc0", "cc0(?: 1 0)?"),
    ("cc-by-sa", "alike", "creative commons attribution share ?alike", "cc by sa", "cc by sa(?: [1-4] 0)?"),
    ("cc-by-nc", "commercial", "creative commons attribution non ?commercial", "cc by nc", "cc by nc(?: [1-4] 0)?"),
    ("cc-by-nd", "deriv", "creative commons attribution no ?deriv(?:ative)?s?", "cc by nd", "cc by nd(?: [1-4] 0)?"),
    ("cc-by-nc-sa", "alike", "creative commons attribution non ?commercial share ?alike", "cc by nc sa", "cc by nc sa(?: [1-4] 0)?"),
    ("cc-by-nc-nd", "deriv", "creative commons attribution non ?commercial no ?deriv(?:ative)?s?", "cc by nc nd", "cc by nc nd(?: [1-4] 0)?"),
    ("cc-by-3.0", "attribution 3", "creative commons attribution 3 0", "cc by 3", "cc by 3 0"),
    ("cc-by-4.0", "attribution 4", "creative commons attribution 4 0", "cc by 4", "cc by 4 0"),
]
# Sentences of license texts and of their standard headers, as words. "bsd" is the grant that all
# BSD licenses and some others begin with; the clauses after it tell which one it is.
DEAL = "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal"
RIGHTS = "including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"
FEE = "this software for any purpose with or without fee is hereby granted"
MATERIALS = "disclaimer in the documentation and or other materials provided with the distribution"
FSF = "as published by the free software foundation"
SENTENCES = [
    ("mit", f"{DEAL} in the software without restriction"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mit-0", f"{DEAL} in the software without restriction {RIGHTS} and to permit persons to whom the software is furnished to do so the software is provided as is"),
    ("ncsa", f"{DEAL} with the software without restriction"),
    ("x11", "the name of the x consortium shall not be used in advertising or otherwise to promote the sale use or other dealings in this software without prior written authorization"),
    ("isc", f"permission to use copy modify and or distribute {FEE} provided that the above copyright notice and this permission notice appear in all copies"),
    ("isc", f"permission to use copy modify and distribute {FEE} provided that the above copyright notice and this permission notice appear in all copies"),
    ("0bsd", f"permission to use copy modify and or distribute {FEE} the software is provided as is"),
    ("hpnd", "permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted"),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-2-clause", f"{MATERIALS} this software is provided by"),
    ("bsd-3-clause", f"{MATERIALS} neither the name of"),
    ("bsd-3-clause", f"{MATERIALS} 3 neither the name of"),
    ("bsd-3-clause", f"{MATERIALS} 4 neither the name of"),
    ("bsd-3-clause", f"{MATERIALS} the name of the author may not be used to endorse"),
    ("bsd-3-clause", f"{MATERIALS} 3 the name of the author may not be used to endorse"),
    ("bsd-4-clause", f"{MATERIALS} all advertising materials mentioning features or use of this software must display"),
    ("bsd-4-clause", f"{MATERIALS} 3 all advertising materials mentioning features or use of this software must display the following acknowledgement this product includes software developed by the university"),
    ("apache-1.1", "products derived from this software may not be called apache nor may apache appear in their name without prior written permission"),
    ("apache-2.0", "apache org licenses license 2 0"),
    ("apache-2.0", "subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("apache-2.0", "you must give any other recipients of the work or derivative works a copy of this license"),
    ("gpl-1.0", f"gnu general public license {FSF} either version 1"),
    ("gpl-1.0", "the license agreements of most software companies try to keep users at the mercy of those companies"),
    ("gpl-2.0", f"gnu general public license {FSF} either version 2"),
    ("gpl-2.0", f"gnu general public license {FSF} version 2"),
    ("gpl-2.0", "the gnu general public license is intended to guarantee your freedom to share and change free software"),
    ("gpl-3.0", f"gnu general public license {FSF} either version 3"),
    ("gpl-3.0", f"gnu general public license {FSF} version 3"),
    ("gpl-3.0", "the gnu general public license is intended to guarantee your freedom to share and change all versions of a program"),
    ("gpl-3.0", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("lgpl-2.0", f"gnu library general public license {FSF} either version 2"),
    ("lgpl-2.0", "this license the library general public license applies to some specially designated free software foundation software"),
    ("lgpl-2.1", f"gnu lesser general public license {FSF} either version 2 1"),
    ("lgpl-2.1", f"gnu lesser general public license {FSF} version 2 1"),
    ("lgpl-2.1", "this license the lesser general public license applies to some specially designated software packages"),
    ("lgpl-3.0", f"gnu lesser general public license {FSF} either version 3"),
    ("lgpl-3.0", f"gnu lesser general public license {FSF} version 3"),
    ("lgpl-3.0", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license"),
    ("agpl-3.0", f"gnu affero general public license {FSF} either version 3"),
    ("agpl-3.0", f"gnu affero general public license {FSF} version 3"),
    ("agpl-3.0", "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("gfdl-1.3", "modify this document under the terms of the gnu free documentation license version 1 3"),
    ("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2.0", "if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("epl-1.0", "made available under the terms of the eclipse public license v1 0"),
    ("epl-2.0", "made available under the terms of the eclipse public license 2 0"),
    ("epl-2.0", "made available under the terms of the eclipse public license v 2 0"),
    ("cddl-1.0", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("cpl-1.0", "the accompanying program is provided under the terms of this common public license"),
    ("artistic-1.0", "the intent of this document is to state the conditions under which a package may be copied"),
    ("artistic-2.0", "this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"),
    ("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely"),
    ("zlib", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("unlicense", "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary"),
    ("openssl", "products derived from this software may not be called openssl nor may openssl appear in their names without prior written permission"),
    ("python-2.0", "psf hereby grants licensee a nonexclusive royalty free world wide license to reproduce analyze test perform and or display publicly"),
    ("ofl-1.1", "permission is hereby granted free of charge to any person obtaining a copy of the font software to use study copy merge embed modify redistribute and sell"),
    ("ofl-1.1", "this font software is licensed under the sil open font license version 1 1"),
    ("wtfpl", "everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed"),
    ("cc0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("cc0-1.0", "creativecommons org publicdomain zero 1 0"),
    *[(f"cc-by-{kind.replace(' ', '-')}", f"creativecommons org licenses by {kind}") for kind in ("sa", "nc", "nd", "nc sa", "nc nd")],
    ("cc-by-3.0", "creativecommons org licenses by 3 0"),
    ("cc-by-4.0", "creativecommons org licenses by 4 0"),
]
# Ways of citing, strongest first: confidence, and the words around the name or short form.
GRANT = "(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of (?:the )?)?{}"
CITATIONS = [
    (1.0, "short", "spdx license identifier {}"),
    (0.95, "name", GRANT),
    (0.9, "short", GRANT),
    (0.8, "name", "{}"),
    (0.6, "short", "{} (?:licen[cs]ed?|or later)"),
]
PHRASE_SCORE = 0.7
# Every rule and phrase needs one of these.
GAP = r"[\x00-/:-@\[-`{-\x7F]+"
ANY = (
    f"(?i)licen[cs]|creative{GAP}commons|cc{GAP}by|no{GAP}attribution|clause|under|or{GAP}later"
    "|permission|permitted|redistribut|disclaimer|misrepresented|authorization|mercy|mpl|unencumbered|anyone|waived|creativecommons"
)


def rules() -> list[tuple[int, str, str, str]]:
    """(rank of the citation, label, keyword, expression) of every rule, strongest first.

    A sentence of a license is as strong as a machine-readable tag, and its own keyword.
    """
    return [(0, label, words, words) for label, words in SENTENCES] + [
        (rank, label, *((name_key, form.format(name)) if by == "name" else (short_key, form.format(short))))
        for rank, (_, by, form) in enumerate(CITATIONS)
        for label, name_key, name, short_key, short in LICENSES
    ]


def word_line(text: Column) -> Column:
    """The words of a text in lower case, with a blank before, between and after them."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), r"[\x00-/:-`{-\x7F]+", " ")


def n_words(line: Column) -> Column:
    return F.regexp_count(line, F.lit("[^ ]+")).cast("long")


def places(line: Column, expression: Column) -> Column:
    """The stretches of words before and between the matches, and after the last."""
    return F.split(line, F.concat(F.lit("(?<= )(?:"), expression, F.lit(")(?= )")), -1)


def find_rules(line: Column) -> Column:
    """All matches of all rules: array of struct(rule, rank, label, k, gap, words).

    ``rule`` tells the rules of a text apart. ``gap`` counts the words since the rule's match before the k-th, ``words`` its own.
    """
    every = F.array(*[
        F.struct(F.lit(rank).alias("rank"), F.lit(label).alias("label"), F.lit(key).alias("key"), F.lit(form).alias("form"))
        for rank, label, key, form in rules()
    ])

    def matches(rule: Column, number: Column) -> Column:
        form = F.concat(F.lit("(?<= )(?:"), rule["form"], F.lit(")(?= )"))
        gaps = F.transform(places(line, rule["form"]), n_words)
        found = F.transform(F.regexp_extract_all(line, form, F.lit(0)), n_words)
        return F.transform(
            F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("words")), lambda x: x["words"].isNotNull()),
            lambda x, k: F.struct(
                number.alias("rule"), rule["rank"].alias("rank"), rule["label"].alias("label"), k.alias("k"), x["gap"].alias("gap"), x["words"].alias("words")
            ),
        )

    return F.flatten(F.transform(F.filter(every, lambda rule: F.contains(line, rule["key"])), matches))


def scan(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text), with its words, phrases and finds.

    Columns: row (a number for the row), doc_id, n_words, phrases (for each of PHRASES a
    struct of label, n, first and last), finds (see :func:`find_rules`).
    """
    likely = F.coalesce(F.col("text").rlike(ANY), F.lit(False))
    lines = docs.select(
        "doc_id",
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x00-/:-@\[-`{-\x7F]+")), F.lit(0)).cast("long").alias("n_words"),
        F.when(likely, word_line(F.col("text"))).alias("line"),
    )

    def phrase(words: str, label: str) -> Column:
        parts, size = places(F.col("line"), F.lit(words)), len(words.split())
        return F.when(F.contains("line", F.lit(f" {words} ")), F.struct(
            F.lit(label).alias("label"), (F.size(parts) - 1).cast("long").alias("n"), n_words(parts[0]).alias("first"),
            (F.col("n_words") - n_words(F.element_at(parts, -1)) - size).alias("last"),
        ))

    return lines.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_words",
        F.array_compact(F.array(*[phrase(*x) for x in PHRASES.items()])).alias("phrases"),
        F.when(F.col("line").isNotNull(), find_rules(F.col("line"))).alias("finds"),
    )


def license_spans(scanned: DataFrame) -> DataFrame:
    """(row, label, rank, start, end) of the finds that stand, in words, end exclusive.

    Dropped is what lies within a find of a stronger citation, or within one of the same
    strength that is longer: "cc by sa" is not also "cc by".
    """
    each = scanned.select("row", F.explode("finds").alias("find")).select("row", "find.*")
    by_rule = Window.partitionBy("row", "rule").orderBy("k")
    placed = each.withColumn("end", F.sum(F.col("gap") + F.col("words")).over(by_rule)).withColumn("start", F.col("end") - F.col("words"))
    # By start, and the longer first: whatever contains a find comes before it.
    before = Window.partitionBy("row").orderBy("start", F.desc("end"), "rank", "label").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.array(*[F.max(F.when(F.col("rank") == rank, F.col("end"))).over(before) for rank in range(len(CITATIONS))])
    within = F.exists(F.slice(reach, F.lit(1), F.col("rank") + 1), lambda end: F.coalesce(end >= F.col("end"), F.lit(False)))
    return placed.withColumn("within", within).where(~F.col("within")).select("row", "label", "rank", "start", "end")


def label_licenses(docs: DataFrame) -> DataFrame:
    """Phrases, license labels and a score for each row of ``docs`` (doc_id, text).

    A null or empty text has no words and no labels, and the score 0. The score is that of the
    strongest citation. Repeated rows each get their own result; other columns are left out.
    """
    scanned = stored(scan(docs), "licenses")
    found = license_spans(scanned).groupBy("row").agg(F.collect_set("label").alias("found"), F.min("rank").alias("best"))
    scores = F.array(*[F.lit(score) for score, _, _ in CITATIONS])
    base = F.transform("phrases", lambda p: p["label"])
    return scanned.join(found, "row", "left").select(
        "doc_id", "n_words",
        F.aggregate("phrases", F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_base"),
        F.array_min(F.transform("phrases", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("phrases", lambda p: p["last"])).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(base, F.coalesce("found", F.array().cast("array<string>"))))), ",").alias("labels"),
        F.greatest(
            F.when(F.size("phrases") > 0, F.lit(PHRASE_SCORE)).otherwise(F.lit(0.0)), F.coalesce(F.get(scores, F.col("best")), F.lit(0.0))
        ).alias("score"),
    )


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document."""
    return label_licenses(tables.read(spark, folder, "documents"))
