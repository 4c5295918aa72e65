"""License scan by ordered signature rules, in DataFrame operations only.

Each license has a rule for each way to state it, from the surest to the weakest: an SPDX tag, a
grant ("licensed under ..."), an address, a mention of its name. Notices that grant a license without
its name, and the addresses of license texts, have signatures of their own. A rule's regular expression runs
only on texts that hold its keyword. Detections may overlap: one that lies inside another of the
same or a surer form is dropped, so "Lesser General Public License" is not also read as the GPL.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = GAP.replace("[", "[^", 1)
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
#: Every base phrase needs a text with this.
ANCHOR = r"[Ll][Ii][Cc][Ee][Nn][Ss][Ee]"
#: Every rule needs a text with one of these, in the form of ``squeezed``: after the first come the names that can do without "license".
STATED = ["licen", "public domain", "zero clause", "bsd", "cc0", "creative commons zero", "cc by", "cecill", "historical permission", "mit no attribution",
          "gpl", "hereby granted", "permission to use", "redistribution", "free software foundation", "neither the name", "creativecommons.org", "mozilla.org/mpl"]
GRANT = r"(?:licen[sc]ed|released|distributed|published|available|provided|dedicated|offered)\s+(?:under|to|by)\s+(?:the\s+)?(?:terms\s+of\s+)?(?:the\s+)?"
BETWEEN = r"[\s,*#/;]+"
CONFIDENCE = [1.0, 0.9, 0.8, 0.6]

#: SPDX identifier; a part that every wording of the name has, in the form of ``squeezed``; the name as a regular
#: expression, where a space stands for any white space, hyphen or comma. Wordings without a common part have lines of their own.
LICENSES = r"""
0BSD|zero clause|(?:BSD zero clause|zero clause BSD)(?: licen[sc]e)?
AFL-3.0|academic free|academic free licen[sc]e(?: v(?:ersion|\.)? ?3(?:\.0)?)?
AGPL-3.0|agpl|(?:GNU )?AGPL(?: ?v(?:ersion|\.)?)?(?: ?3(?:\.0)?)?
AGPL-3.0|affero|(?:GNU )?affero general public licen[sc]e(?: v(?:ersion|\.)? ?3(?:\.0)?)?
Apache-1.1|apache|apache (?:software )?licen[sc]e v?(?:ersion )?1\.1
Apache-2.0|apache|apache (?:software )?licen[sc]e (?:v(?:ersion|\.)? ?)?2(?:\.0)?
APSL-2.0|apple public|apple public source licen[sc]e
Artistic-1.0|artistic licen|artistic licen[sc]e (?:v(?:ersion)? ?)?1\.0
Artistic-2.0|artistic licen|artistic licen[sc]e (?:v(?:ersion)? ?)?2(?:\.0)?
Beerware|beer|beer ?ware licen[sc]e
BlueOak-1.0.0|blue oak|blue oak model licen[sc]e
BSD|bsd|BSD(?: style)? licen[sc]e
BSD-2-Clause|bsd|(?:(?:simplified|freebsd) BSD|BSD 2 clause|(?:2|two) clause BSD)(?: licen[sc]e)?
BSD-3-Clause|bsd|(?:(?:new|modified|revised) BSD|BSD 3 clause|(?:3|three) clause BSD)(?: licen[sc]e)?
BSD-4-Clause|bsd|(?:(?:original|old) BSD|BSD 4 clause|(?:4|four) clause BSD)(?: licen[sc]e)?
BSL-1.0|boost software|boost software licen[sc]e
BUSL-1.1|business source|business source licen[sc]e
CC0-1.0|cc0|CC0(?: 1\.0)?(?: universal)?
CC0-1.0|creative commons zero|creative commons zero(?: 1\.0)?(?: universal)?
CC-BY-4.0|cc by|CC BY (?:4\.0|international)
CC-BY-3.0|cc by|CC BY 3\.0
CC-BY-2.0|cc by|CC BY 2\.0
CC-BY-SA-4.0|cc by sa|CC BY SA 4\.0
CC-BY-SA-3.0|cc by sa|CC BY SA 3\.0
CC-BY-SA-2.5|cc by sa|CC BY SA 2\.5
CC-BY-NC-4.0|cc by nc|CC BY NC 4\.0
CC-BY-NC-3.0|cc by nc|CC BY NC 3\.0
CC-BY-ND-4.0|cc by nd|CC BY ND 4\.0
CC-BY-NC-SA-4.0|cc by nc sa|CC BY NC SA 4\.0
CC-BY-NC-SA-3.0|cc by nc sa|CC BY NC SA 3\.0
CC-BY-NC-ND-4.0|cc by nc nd|CC BY NC ND 4\.0
CC-BY-NC-ND-3.0|cc by nc nd|CC BY NC ND 3\.0
CDDL-1.0|common development|common development (?:and|&) distribution licen[sc]e(?: (?:v(?:ersion)? ?)?1\.0)?
CECILL-2.1|cecill|cecill(?: free software)?(?: licen[sc]e)?(?: agreement)?
CPAL-1.0|common public attribution|common public attribution licen[sc]e
CPL-1.0|common public licen|common public licen[sc]e
ECL-2.0|educational community|educational community licen[sc]e
Elastic-2.0|elastic licen|elastic licen[sc]e
EPL-1.0|eclipse public|eclipse public licen[sc]e (?:v(?:ersion)? ?)?1(?:\.0)?
EPL-2.0|eclipse public|eclipse public licen[sc]e (?:v(?:ersion)? ?)?2(?:\.0)?
EUPL-1.2|european union public|european union public licen[sc]e
GFDL-1.3|free documentation|(?:GNU )?free documentation licen[sc]e
GPL|gpl|(?:GNU )?GPL
GPL-2.0|gpl|(?:GNU )?GPL(?: ?v(?:ersion|\.)?)? ?2(?:\.0)?
GPL-3.0|gpl|(?:GNU )?GPL(?: ?v(?:ersion|\.)?)? ?3(?:\.0)?
GPL-1.0|general public licen|(?:GNU )?general public licen[sc]e v(?:ersion)? ?1(?:\.0)?
GPL-2.0|general public licen|(?:GNU )?general public licen[sc]e v(?:ersion)? ?2(?:\.0)?
GPL-3.0|general public licen|(?:GNU )?general public licen[sc]e v(?:ersion)? ?3(?:\.0)?
HPND|historical permission|historical permission notice(?: and disclaimer)?
ICU|icu licen|ICU licen[sc]e
IJG|jpeg group|independent JPEG group licen[sc]e
IPL-1.0|ibm public|IBM public licen[sc]e
ISC|isc licen|ISC licen[sc]e
LGPL-2.1|lgpl|(?:GNU )?LGPL(?: ?v(?:ersion|\.)?)? ?2\.1
LGPL-3.0|lgpl|(?:GNU )?LGPL(?: ?v(?:ersion|\.)?)? ?3(?:\.0)?
LGPL-2.0|library general|(?:GNU )?library general public licen[sc]e(?: v(?:ersion)? ?2(?:\.0)?)?
LGPL-2.1|lesser general|(?:GNU )?lesser general public licen[sc]e v(?:ersion)? ?2\.1
LGPL-3.0|lesser general|(?:GNU )?lesser general public licen[sc]e(?: v(?:ersion)? ?3(?:\.0)?)?
LPPL-1.3c|latex project|latex project public licen[sc]e
MIT|mit licen|MIT licen[sc]e
MIT-0|mit no attribution|MIT no attribution(?: licen[sc]e)?
MPL-1.1|mozilla public|mozilla public licen[sc]e (?:v(?:ersion)? ?)?1\.1
MPL-2.0|mozilla public|mozilla public licen[sc]e (?:v(?:ersion)? ?)?2(?:\.0)?
MS-PL|microsoft public|microsoft public licen[sc]e
MS-RL|microsoft reciprocal|microsoft reciprocal licen[sc]e
MulanPSL-2.0|mulan|mulan permissive software licen[sc]e
NCSA|illinois|(?:university of )?illinois(?:/NCSA)? open source licen[sc]e
ODbL-1.0|open database|(?:open data commons )?open database licen[sc]e
ODC-By-1.0|open data commons|open data commons attribution licen[sc]e
OFL-1.1|open font|(?:SIL )?open font licen[sc]e
OpenSSL|openssl licen|openssl licen[sc]e
OSL-3.0|open software licen|open software licen[sc]e
PDDL-1.0|public domain|public domain dedication (?:and|&) licen[sc]e
PHP-3.01|php licen|PHP licen[sc]e
PostgreSQL|postgresql licen|postgresql licen[sc]e
PSF-2.0|python software|python software foundation licen[sc]e
QPL-1.0|q public licen|q public licen[sc]e
SSPL-1.0|server side public|server side public licen[sc]e
Unicode-3.0|unicode licen|unicode licen[sc]e
Unlicense|unlicen|(?:the )?unlicen[sc]e
UPL-1.0|universal permissive|universal permissive licen[sc]e
Vim|vim licen|vim licen[sc]e
W3C|w3c|W3C (?:software )?(?:notice and )?licen[sc]e
WTFPL|do what the f|do what the f[a-z*]+ you want to public licen[sc]e
X11|x11 licen|X11 licen[sc]e
Zlib|zlib|zlib(?:/libpng)? licen[sc]e
ZPL-2.1|zope public|zope public licen[sc]e
Public-Domain|public domain|public domain
"""

#: Form, label, keyword and wording of notices and addresses. A space stands for white space, commas and the marks that
#: begin a line of comment in source code.
SIGNATURES = r"""
1|mit|hereby granted|permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
1|bsl-1.0|hereby granted|permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
1|ofl-1.1|hereby granted|permission is hereby granted free of charge to any person obtaining a copy of the font software
1|isc|permission to use|permission to use copy modify and(?:/or)? distribute this software for any purpose with or without fee is hereby granted
1|hpnd|permission to use|permission to use copy modify and distribute this software and its documentation for any purpose(?: and)? without fee is hereby granted
1|bsd|redistribution|redistribution and use in source and binary forms with or without modification are permitted
1|bsd-3-clause|neither the name|neither the names? of [^.;]{1,200}? may be used to endorse or promote products derived from this software
1|apache-2.0|apache licen|licensed under the apache license version 2\.0 \(the "?license"?\);? you may not use this file except in compliance
1|gpl-2.0|free software foundation|(?<!(?:lesser|library|affero)[\s,*#/]{1,9})general public license as published by the free software foundation[;:]?(?: either)? version 2(?![.\d])
1|gpl-3.0|free software foundation|(?<!(?:lesser|library|affero)[\s,*#/]{1,9})general public license as published by the free software foundation[;:]?(?: either)? version 3(?![.\d])
1|lgpl-2.1|free software foundation|lesser general public license as published by the free software foundation[;:]?(?: either)? version 2\.1
1|lgpl-3.0|free software foundation|lesser general public license as published by the free software foundation[;:]?(?: either)? version 3
1|agpl-3.0|free software foundation|affero general public license as published by the free software foundation[;:]?(?: either)? version 3
1|unlicense|public domain|this is free and unencumbered software released into the public domain
2|apache-2.0|apache.org/licenses|apache\.org/licenses/license-2\.0
2|gpl-2.0|gnu.org/licenses|gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0
2|gpl-3.0|gnu.org/licenses|gnu\.org/licenses/gpl-3\.0
2|lgpl-2.1|gnu.org/licenses|gnu\.org/licenses/(?:old-licenses/)?lgpl-2\.1
2|lgpl-3.0|gnu.org/licenses|gnu\.org/licenses/lgpl-3\.0
2|agpl-3.0|gnu.org/licenses|gnu\.org/licenses/agpl-3\.0
2|mpl-2.0|mozilla.org/mpl|mozilla\.org/mpl/2\.0
2|cc0-1.0|creativecommons.org|creativecommons\.org/publicdomain/zero/1\.0
2|cc-by-4.0|creativecommons.org|creativecommons\.org/licenses/by/4\.0
2|cc-by-sa-3.0|creativecommons.org|creativecommons\.org/licenses/by-sa/3\.0
2|cc-by-sa-4.0|creativecommons.org|creativecommons\.org/licenses/by-sa/4\.0
2|cc-by-nc-4.0|creativecommons.org|creativecommons\.org/licenses/by-nc/4\.0
2|cc-by-nc-sa-4.0|creativecommons.org|creativecommons\.org/licenses/by-nc-sa/4\.0
2|cc-by-nc-nd-4.0|creativecommons.org|creativecommons\.org/licenses/by-nc-nd/4\.0
3|cc-by|cc by|cc-by(?![\w])
3|cc-by-sa|cc by sa|cc[\s-]by-sa(?![\w])
3|cc-by-nc|cc by nc|cc[\s-]by-nc(?![\w])
3|cc-by-nd|cc by nd|cc[\s-]by-nd(?![\w])
3|cc-by-nc-sa|cc by nc sa|cc[\s-]by-nc-sa(?![\w])
3|cc-by-nc-nd|cc by nc nd|cc[\s-]by-nc-nd(?![\w])
"""


def signature_rules() -> list[tuple[str, int, str, str]]:
    """(label, form, keyword, regular expression) of every rule, the surest form of each license first."""
    found = []
    for line in LICENSES.strip().splitlines():
        spdx, part, name = line.split("|", 2)
        label, code = spdx.lower(), spdx.replace(".", r"\.")
        key = label.replace("-", " ")
        name = name.replace(" ?", r"[\s\-,]*").replace(" ", r"[\s\-,]+")
        found += [
            (label, 0, key, rf"(?i)SPDX-License-Identifier:\s*{code}(?:-only|-or-later|\+)?(?![\w.+\-])"),
            (label, 1, part, rf"(?i){GRANT}{name}(?![\w])"),
            (label, 2, key, rf"(?i)(?:opensource|spdx|choosealicense)\.(?:org|com)/licenses/{code}(?![\w.\-]*\w)"),
            (label, 3, part, rf"(?i)(?<![\w]){name}(?![\w])"),
        ]
    for line in SIGNATURES.strip().splitlines():
        form, label, keyword, wording = line.split("|", 3)
        found.append((label, int(form), keyword, rf"(?i)(?<![\w]){wording.replace(' ', BETWEEN)}"))
    return list(dict.fromkeys(found))


def squeezed(text: Column) -> Column:
    """Lower case, with one space for any run of white space, hyphens and commas, so that keywords may have several words."""
    return F.regexp_replace(F.lower(text), r"[\s\-,]+", " ")


def words_in(text: Column) -> Column:
    """Number of words: the parts between gaps, without the empty ones before the first and after the last gap."""
    parts = F.array(F.split(text, f"{GAP}+", -1))
    empty = lambda part: (part == "").cast("int")
    return F.transform(parts, lambda x: F.when(F.size(x) == 1, 1 - empty(x[0])).otherwise(F.size(x) - empty(x[0]) - empty(F.element_at(x, -1))))[0]


def phrase_places(text: Column) -> list[Column]:
    """How often the base phrases occur, the first and last word they start at, and their labels.

    A phrase's words stand apart by anything but ASCII letters, digits and other characters beyond ASCII.
    """
    one = {label: (GAP + "+").join(phrase.split()) for label, phrase in PHRASES.items()}
    pattern = lambda inside: F.lit(f"(?i)(?<!{WORD})(?:{inside})(?!{WORD})")
    every = pattern("|".join(one.values()))
    after = F.element_at(F.split(text, every, -1), -1)
    last = F.element_at(F.regexp_extract_all(text, every, 0), -1)
    some = text.rlike(ANCHOR)
    n = F.when(some, F.regexp_count(text, every)).otherwise(0)
    return [
        n.cast("long").alias("n_base"),
        F.when(n > 0, words_in(F.split(text, every, 2)[0])).cast("long").alias("first_word"),
        F.when(n > 0, words_in(text) - words_in(after) - words_in(last)).cast("long").alias("last_word"),
        F.when(n > 0, F.array_compact(F.array(*(F.when(text.rlike(f"(?i)(?<!{WORD})(?:{p})(?!{WORD})"), F.lit(label)) for label, p in one.items())))).otherwise(F.array().cast("array<string>")).alias("base"),
    ]


def detections(documents: DataFrame) -> DataFrame:
    """What the rules find in ``documents`` (row_key, text): label, form, and the span it covers in characters."""
    spark = SparkSession.getActiveSession()
    rules = signature_rules()
    table = spark.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(i).alias("rule"), F.lit(label).alias("label"), F.lit(form).alias("form"), F.lit(keyword).alias("keyword"), F.lit(pattern).alias("pattern"))
        for i, (label, form, keyword, pattern) in enumerate(rules)))))
    keywords = F.array(*(F.lit(k) for k in sorted({keyword for _, _, keyword, _ in rules})))
    held = documents.withColumn("squeezed", squeezed(F.col("text")))
    stated = reduce(or_, (F.contains("squeezed", F.lit(part)) for part in STATED))
    held = held.select("row_key", "text", F.explode(F.when(stated, F.filter(keywords, lambda k: F.contains(F.col("squeezed"), k)))).alias("keyword"))
    found = held.join(F.broadcast(table), "keyword").where(F.expr("rlike(text, pattern)"))
    lengths = lambda texts: F.transform(texts, F.length)
    spans = found.select("row_key", "rule", "label", "form", F.posexplode(F.arrays_zip(
        lengths(F.regexp_extract_all("text", F.col("pattern"), F.lit(0))).alias("size"), lengths(F.split("text", F.col("pattern"), -1)).alias("gap")))).where("col.size is not null")
    before = Window.partitionBy("row_key", "rule").orderBy("pos")
    end = F.sum(F.col("col.gap") + F.col("col.size")).over(before)
    # Equal rows share a key; their spans count once.
    spans = spans.repartition("row_key").dropDuplicates(["row_key", "rule", "pos"]).withColumn("end", end).withColumn("start", F.col("end") - F.col("col.size"))
    wider = Window.partitionBy("row_key").orderBy("start", F.desc("end"), "form", "rule").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce(*(F.when(F.col("form") == form, F.max(F.when(F.col("form") <= form, F.col("end"))).over(wider)) for form in range(len(CONFIDENCE))), F.lit(-1))
    return spans.withColumn("reach", reach).where("reach < end").select("row_key", "label", "form", "start", "end")


def scan(documents: DataFrame) -> DataFrame:
    """Licenses stated in ``documents`` (doc_id, text).

    Returns doc_id, n_words, n_base, first_word, last_word, base_labels, labels and score: the
    confidence of the surest detection, 0.5 for a base phrase alone and 0 for none. A null text
    counts as empty. Equal rows get equal results.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    base = texts.select("doc_id", "row_key", words_in(F.col("text")).cast("long").alias("n_words"), *phrase_places(F.col("text")))
    confidence = F.element_at(F.array(*map(F.lit, CONFIDENCE)), F.min("form") + 1)
    found = detections(texts).groupBy("row_key").agg(F.collect_set("label").alias("found"), confidence.alias("confidence"))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return base.join(found, "row_key", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", joined(F.col("base")).alias("base_labels"),
        joined(F.array_union("base", F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
        F.coalesce("confidence", F.when(F.col("n_base") > 0, 0.5), F.lit(0.0)).alias("score"))
