"""Reference texts and notices for licence detection, plus digests of the long licences."""

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# SPDX identifiers mapped to the licence names used in notices and titles.
_LICENCE_NAMES = {
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-2.0-or-later": (
        "GNU General Public License, version 2 or later",
        "GPLv2 or later",
    ),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GPLv3"),
    "GPL-3.0-or-later": (
        "GNU General Public License, version 3 or later",
        "GPLv3 or later",
    ),
    "ISC": ("ISC License",),
    "LGPL-2.1-only": ("GNU Lesser General Public License, version 2.1", "LGPLv2.1"),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("MIT License", "MIT License (MIT)"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": (),
    "Zlib": ("zlib License",),
}
# Creative Commons licence conditions (abbreviation and full name) and versions.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}
# Fragments that precede the licence name in a one-sentence notice.
_SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "a", "the", "the terms of the")
# SHA-256 of the canonical texts of long licences, as Debian ships them. Where a licence is listed
# twice, the second digest excludes the appendix on how to apply its terms.
_LONG_LICENCE_DIGESTS = {
    "f213b407df637bc294997de205aecfc82e06a5e4ef6d75893ec348ca26dd13c2": "Apache-2.0",
    "24ba171ebbbd6eca7b8e3ff38b568cbcf55acee49ca31ff39168122f6ddc98fe": "Apache-2.0",
    "b06eda62b7e0c69e6f8a5960610095b69349654af941a79eca834edcd5e64e49": "Artistic-1.0-Perl",
    "39d45f9c62b038145006a228a201a41f601ba17dc8b3133443fa291466ba1913": "CC0-1.0",
    "11b443626816c538e555b7fb60eaba9f2a83a9ecb67ad4a1663e07c118b8e550": "GFDL-1.2-only",
    "cc84a6c6a2b84e8cde0619ed37d987e1a9b39e53ddcaf34f4735e2138dfe6e4a": "GFDL-1.3-only",
    "c306b3615801c36b1db5bea9ea7a151745b51407263b2ad066cec7e2dcf13f6b": "GPL-1.0-only",
    "0460830f1601ab5f615dd93818221b48820590af661686bdf540c70fe3d696a4": "GPL-1.0-only",
    "900758e41e829e2d70e5d6efd9883ea34bd2f990abef5f05b12ece4bafa17d2b": "GPL-2.0-only",
    "80edaf5771a2ca5e7df6a5c023beb15391e60cf1bbae81a82600bb184fecef39": "GPL-2.0-only",
    "819b06c3996f37850917e7a4bd9811c4ff2e4e1b9fa0722a8cfb495eab6588cf": "GPL-3.0-only",
    "8c24ccf35998bd73317aa0801f6e6cbd865514baf55f246a48a8e890d1abc3d1": "GPL-3.0-only",
    "62c306bba7828a02209a0800a2da19ae063811f86f71a2638a0ef1d8b335004f": "LGPL-2.0-only",
    "2894b2cb46a2c83844eec54a57337498c55bc0779fe2dbdd14bc94a567a3c32e": "LGPL-2.0-only",
    "b62d04c0ab535d82cb96aefa3f4237155d798a1f839aca5ae98ba49f03f3bc7b": "LGPL-2.1-only",
    "303c35384a2d8ff561e8480f4d8bc87bd79ea2d92d62ba0b24d22e2c1f88f1e3": "LGPL-2.1-only",
    "cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45": "LGPL-3.0-only",
    "661007e231ca5b302d4c3ee263967beb6a810bf9cb12a246d2d15ac0c31860b5": "MPL-1.1",
    "2dca1486b3652fa5c4043c17f6755fcb372a3ea6a1721c5c6dcf83806278116b": "MPL-2.0",
}


def builtin_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in short licence texts, file headers, SPDX tags and one-sentence notices."""
    licences, texts = zip(*_read_full_texts(), *_generate_notices())
    return spark.createDataFrame(pa.table({"licence": licences, "text": texts}))


def long_licence_digests(spark: SparkSession) -> DataFrame:
    """Return `licence, digest` for the full Apache, Artistic, CC0, GNU and Mozilla licences."""
    digests, licences = zip(*_LONG_LICENCE_DIGESTS.items())
    return spark.createDataFrame(pa.table({"licence": licences, "digest": digests}))


def read_licences(spark: SparkSession, licence_dir: str) -> DataFrame:
    """Read a directory of `<identifier>.txt` licence files, such as the SPDX licence list."""
    texts = spark.read.text(licence_dir, wholetext=True, pathGlobFilter="*.txt")
    licence_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return texts.select(licence_id.alias("licence"), F.col("value").alias("text"))


def _read_full_texts() -> Iterator[tuple[str, str]]:
    for file in (files(__package__) / "licence_texts").iterdir():
        licence = file.name.removesuffix(".txt")
        text = file.read_text(encoding="utf-8")
        yield licence, text
        for article, title in product(("", "The "), _LICENCE_NAMES[licence]):
            yield licence, f"{article}{title}\n\n{text}"


def _generate_notices() -> Iterator[tuple[str, str]]:
    names = dict(_LICENCE_NAMES)
    for (code, title), (version, scope) in product(
        _CC_CONDITIONS.items(), _CC_VERSIONS.items()
    ):
        names[f"CC-{code}-{version}"] = (
            f"CC {code} {version} License",
            f"Creative Commons {title} {version} {scope} License",
        )
    for licence, aliases in names.items():
        yield licence, f"SPDX-License-Identifier: {licence}"
        for fragments in product(_SUBJECTS, _VERBS, _ARTICLES, (licence, *aliases)):
            yield licence, " ".join(filter(None, fragments))
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
