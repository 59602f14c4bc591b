"""Licence statements in texts, found by an ordered list of signature rules.

Every rule is a regular expression over a text's words with a label, a rank
and a confidence. Texts without any of a few gate words are passed over; in
the others a rule runs only if one of its keywords occurs. A detection that lies
within a better one is suppressed, so "GNU Lesser General Public License"
doesn't also count as a plain mention. All of it happens inside the row:
no shuffle, no join, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.llm.text import spaced_words, word_count
from railhouse.sources.tables import read_table

#: Phrases that always give their label, wherever their words stand in a row.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: label: (keywords, full names, short names), the names as patterns in words. Every name holds a keyword. A full name
#: tells of a licence wherever it stands; a short one, such as "mit", only within a statement.
NAMES = {
    "gpl": (["general public", "gpl"], r"(?:gnu )?general public licen[sc]e|(?:gnu )?gpl(?: ?v[123])?", ""),
    "lgpl": (["lesser general", "lgpl"], r"(?:gnu )?lesser general public licen[sc]e|(?:gnu )?lgpl(?: ?v[23])?", ""),
    "agpl": (["affero", "agpl"], r"(?:gnu )?affero general public licen[sc]e|(?:gnu )?agpl(?: ?v[13])?", ""),
    "gfdl": (["free documentation", "gfdl"], r"(?:gnu )?free documentation licen[sc]e|gfdl", ""),
    "apache": (["apache"], r"apache(?: software)? licen[sc]e", r"apache 2(?: 0)?"),
    "mit": (["mit"], r"(?:the )?mit(?: expat)? licen[sc]e", "mit"),
    "bsd": (
        ["bsd"],
        r"(?:[234] clause )?(?:new |modified |simplified |revised )?bsd(?: [234] clause)? licen[sc]e|[234] clause bsd|bsd [234] clause",
        r"(?:new |modified |simplified |revised )?bsd",
    ),
    "isc": (["isc"], r"isc licen[sc]e", "isc"),
    "mpl": (["mozilla", "mpl"], r"mozilla public licen[sc]e", "mpl"),
    "epl": (["eclipse", "epl"], r"eclipse public licen[sc]e", "epl"),
    "edl": (["eclipse distribution"], r"eclipse distribution licen[sc]e", ""),
    "cddl": (["common development", "cddl"], r"common development and distribution licen[sc]e|cddl", ""),
    "cpl": (["common public"], r"common public licen[sc]e", ""),
    "eupl": (["european union public", "eupl"], r"european union public licen[sc]e|eupl", ""),
    "artistic": (["artistic"], r"(?:perl )?artistic licen[sc]e", r"artistic 2(?: 0)?"),
    "zlib": (["zlib"], r"zlib(?: libpng)? licen[sc]e", ""),
    "boost": (["boost"], r"boost software licen[sc]e", ""),
    "unlicense": (["unlicense"], r"(?:the )?unlicense", ""),
    "wtfpl": (["wtfpl"], r"wtfpl", ""),
    "python": (["python"], r"python(?: software foundation)? licen[sc]e", ""),
    "php": (["php"], r"php licen[sc]e", ""),
    "ruby": (["ruby"], r"ruby licen[sc]e", ""),
    "openssl": (["openssl"], r"openssl licen[sc]e", ""),
    "postgresql": (["postgresql"], r"postgresql licen[sc]e", ""),
    "ofl": (["open font", "ofl"], r"(?:sil )?open font licen[sc]e", "ofl"),
    "odbl": (["database licen", "odbl"], r"open (?:data commons open )?database licen[sc]e|odbl", ""),
    "ms-pl": (["microsoft"], r"microsoft (?:public|reciprocal) licen[sc]e", ""),
    "cc-by-nc-nd": (
        ["cc by nc nd", "attribution non"],
        r"cc by nc nd|(?:creative commons )?attribution non ?commercial no ?deriv(?:ative)?s(?: works)?", "",
    ),
    "cc-by-nc-sa": (
        ["cc by nc sa", "attribution non"],
        r"cc by nc sa|(?:creative commons )?attribution non ?commercial share ?alike", "",
    ),
    "cc-by-nc": (["cc by nc", "attribution non"], r"cc by nc|(?:creative commons )?attribution non ?commercial", ""),
    "cc-by-nd": (
        ["cc by nd", "attribution no"],
        r"cc by nd|(?:creative commons )?attribution no ?deriv(?:ative)?s(?: works)?", "",
    ),
    "cc-by-sa": (["cc by sa", "attribution share"], r"cc by sa|(?:creative commons )?attribution share ?alike", ""),
    "cc-by": (["cc by"], r"cc by", ""),
    "cc-by-name": (["creative commons attribution"], r"creative commons attribution", ""),
    "cc0": (["cc0", "creative commons zero"], r"cc0|creative commons zero", ""),
    "public-domain": (["public domain"], r"(?:the )?public domain", ""),
}

#: How a statement names its licence, best evidence first, with its confidence.
STATEMENTS = [
    (r"spdx license identifier (?:{name})(?: only| or later)?(?: [0-9]+)*", 1.0),
    (r"licen[sc]ed under (?:the )?(?:terms of (?:the )?)?(?:{name})(?: licen[sc]e)?(?: version)?(?: v?[0-9]+)*", 0.95),
    (r"(?:released|distributed|published|available|dedicated) (?:under|to) (?:the )?(?:terms of (?:the )?)?(?:{name})"
     r"(?: licen[sc]e)?(?: version)?(?: v?[0-9]+)*", 0.95),
    (r"subject to (?:the )?(?:terms (?:and conditions )?of )?(?:the )?(?:{name})(?: version)?(?: v?[0-9]+)*", 0.9),
    (r"(?:{full}) (?:licen[sc]e )?version v?[0-9]+(?: [0-9]+)*", 0.85),
    (r"(?:copy|text|terms) of the (?:{name})", 0.8),
]

#: Confidence of a full name outside any statement, as in a heading.
PLAIN_NAME = 0.5

#: Notices that name no licence: label, keyword, pattern, confidence.
NOTICES = [
    ("all-rights-reserved", "rights reserved", r"all rights reserved", 0.9),
    ("permissive-text", "hereby granted", r"permission is hereby granted free of charge to any person", 0.9),
    ("proprietary", "proprietary", r"proprietary and confidential", 0.8),
]

#: Every rule's pattern needs one of these to occur.
GATES = ["licen", "gpl", "gfdl", "cddl", "eupl", "odbl", "wtfpl", "cc by", "cc0", "creative commons", "attribution ",
         "public domain", "clause bsd", "bsd 2 clause", "bsd 3 clause", "bsd 4 clause", "rights reserved", "hereby granted",
         "proprietary", "subject to", "terms of", "text of", "copy of", " version ",
         *[f"{verb} {to}" for verb in ("released", "distributed", "published", "available", "dedicated") for to in ("under", "to")]]


def rules() -> list[tuple[str, list[str], str, int, float]]:
    """Every rule as (label, keywords, pattern, rank, confidence); a lower rank wins."""
    named = [
        (label, keywords, statement.format(name=f"{full}|{short}" if short else full, full=full), rank, confidence)
        for rank, (statement, confidence) in enumerate(STATEMENTS)
        for label, (keywords, full, short) in NAMES.items()
    ]
    notices = [(label, [keyword], pattern, len(STATEMENTS), confidence) for label, keyword, pattern, confidence in NOTICES]
    plain = [(label, keywords, full, len(STATEMENTS) + 1, PLAIN_NAME) for label, (keywords, full, _) in NAMES.items()]
    return named + notices + plain


def _whole_words(pattern: str) -> str:
    return f"(?<![^ ])(?:{pattern})(?![^ ])"


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _spans(spaced: Column, pattern: Column) -> Column:
    """Array of (first word, end word) for each match of ``pattern`` in spaced words."""
    between = F.split(spaced, pattern, -1)
    found = F.regexp_extract_all(spaced, pattern, F.lit(0))
    none = F.array().cast("array<struct<start:int,stop:int>>")
    walked = F.aggregate(
        F.arrays_zip(between.alias("between"), found.alias("found")),
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, piece: F.when(piece["found"].isNull(), done).otherwise(
            F.struct(
                (done["at"] + _spaces(piece["between"]) + _spaces(piece["found"])).alias("at"),
                F.concat(
                    done["spans"],
                    F.array(
                        F.struct(
                            (done["at"] + _spaces(piece["between"])).alias("start"),
                            (done["at"] + _spaces(piece["between"]) + _spaces(piece["found"]) + 1).alias("stop"),
                        )
                    ),
                ).alias("spans"),
            )
        ),
    )
    return walked["spans"]


def _rule_array(listed: list[tuple[str, list[str], str, int, float]]) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(label).alias("label"),
                F.array(*map(F.lit, keywords)).alias("keywords"),
                F.lit(_whole_words(pattern)).alias("pattern"),
                F.lit(rank).alias("rank"),
                F.lit(confidence).alias("confidence"),
            )
            for label, keywords, pattern, rank, confidence in listed
        ]
    )


def _detections(spaced: Column, listed: list[tuple[str, list[str], str, int, float]]) -> Column:
    """Array of (label, rank, confidence, start, stop) of all rules of which a keyword occurs."""
    due = F.filter(_rule_array(listed), lambda rule: F.exists(rule["keywords"], lambda keyword: spaced.contains(keyword)))
    return F.flatten(
        F.transform(
            due,
            lambda rule: F.transform(
                _spans(spaced, rule["pattern"]),
                lambda span: F.struct(
                    rule["label"].alias("label"),
                    rule["rank"].alias("rank"),
                    rule["confidence"].alias("confidence"),
                    span["start"].alias("start"),
                    span["stop"].alias("stop"),
                ),
            ),
        )
    )


def _unsuppressed(found: Column) -> Column:
    """Drop each detection that lies within a longer one, or in one of equal extent with a lower rank."""
    length = lambda d: d["stop"] - d["start"]
    return F.filter(
        found,
        lambda d: ~F.exists(
            found,
            lambda other: (other["start"] <= d["start"])
            & (other["stop"] >= d["stop"])
            & ((length(other) > length(d)) | (other["rank"] < d["rank"])),
        ),
    )


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def license_scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the licence findings of each document's whole text to its key ``doc_id``.

    Returns doc_id, n_words, n_base (places of the base phrases), first_word
    and last_word (smallest and largest start of those places, NULL if none),
    base_labels, labels (with the rules' labels), score (confidence of the
    best finding, 0 if none) and detections. NULL and empty texts have no
    words and no findings. Repeated rows each give their own row; other
    columns are ignored.
    """
    base = [(label, [phrase], phrase, 0, 1.0) for phrase, label in BASE_PHRASES.items()]
    empty = F.array().cast("array<struct<label:string,rank:int,confidence:double,start:int,stop:int>>")
    gated = F.lit(False)
    for gate in GATES:
        gated = gated | F.col("_words").contains(gate)
    scanned = (
        docs.select("doc_id", spaced_words(F.col(text)).alias("_words"))
        .withColumn("n_words", word_count(F.col("_words")))
        .withColumn("_gated", gated)
        .withColumn("_base", F.when(F.col("_gated"), _detections(F.col("_words"), base)).otherwise(empty))
        .withColumn("_found", F.when(F.col("_gated"), _detections(F.col("_words"), rules())).otherwise(empty))
        .withColumn("detections", _unsuppressed(F.col("_found")))
    )
    starts = F.transform(F.col("_base"), lambda d: d["start"].cast("long"))
    base_labels = F.transform(F.col("_base"), lambda d: d["label"])
    best = F.array_max(F.transform(F.concat("_base", "detections"), lambda d: d["confidence"]))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("_base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _joined(base_labels).alias("base_labels"),
        _joined(F.concat(base_labels, F.transform("detections", lambda d: d["label"]))).alias("labels"),
        F.coalesce(best, F.lit(0.0)).alias("score"),
        "detections",
    )


def license_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence findings of every document of a source folder."""
    return license_scan(read_table(spark, source_dir, "documents")).drop("detections")
