"""The default catalogue for licence scans: full texts of common licences, and notices that name a licence."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from importlib import resources
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Licence families, as (SPDX identifier prefix, versions, aliases).
_LICENCE_FAMILIES = (
    ("0BSD", (), ("Zero-Clause BSD",)),
    ("AGPL", ("3.0",), ("GNU AGPL", "GNU Affero General Public")),
    ("Apache", ("1.1", "2.0"), ()),
    ("BSD-2-Clause", (), ("2-Clause BSD", "Simplified BSD")),
    ("BSD-3-Clause", (), ("3-Clause BSD", "New BSD")),
    ("BSL", ("1.0",), ("Boost Software",)),
    ("CC-BY", ("3.0", "4.0"), ("Creative Commons Attribution",)),
    ("CC-BY-NC", ("3.0", "4.0"), ("Creative Commons Attribution-NonCommercial",)),
    (
        "CC-BY-NC-ND",
        ("3.0", "4.0"),
        ("Creative Commons Attribution-NonCommercial-NoDerivatives",),
    ),
    (
        "CC-BY-NC-SA",
        ("3.0", "4.0"),
        ("Creative Commons Attribution-NonCommercial-ShareAlike",),
    ),
    ("CC-BY-ND", ("3.0", "4.0"), ("Creative Commons Attribution-NoDerivatives",)),
    ("CC-BY-SA", ("3.0", "4.0"), ("Creative Commons Attribution-ShareAlike",)),
    ("CC0", ("1.0",), ("Creative Commons Zero",)),
    ("EPL", ("1.0", "2.0"), ("Eclipse Public",)),
    ("GPL", ("2.0", "3.0"), ("GNU GPL", "GNU General Public")),
    ("ISC", (), ()),
    ("LGPL", ("2.1", "3.0"), ("GNU LGPL", "GNU Lesser General Public")),
    ("MIT", (), ()),
    ("MPL", ("1.1", "2.0"), ("Mozilla Public",)),
    ("Unlicense", (), ()),
    ("Zlib", (), ()),
)

# A notice combines one phrase from each tuple, followed by a licence name.
_NOTICE_PREFIXES = (
    ("", "This file is", "This project is", "This software is", "This work is"),
    ("distributed under", "licensed under", "released under"),
    ("", "a", "the", "the terms of the"),
)

# Alternative titles for short licences, in addition to their standard names.
_TITLE_ALIASES = {
    "Apache-2.0": ("Apache Software License 2.0",),
    "BSD-2-Clause": ("BSD License",),
    "BSD-3-Clause": ("BSD License",),
}

# Published wording variants of short licences, as (standard wording, replacement).
_WORDING_VARIANTS = {
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may",
        "The name of the author may not",
    ),
    "ISC": ("and/or", "and"),
    "MIT": (
        "this permission notice",
        "this permission notice (including the next paragraph)",
    ),
}

# In a long licence, the appendix after this line only explains how to apply the licence and is often omitted.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
_LONG_SUFFIX = "_full"


def _generate_versioned_names(name: str, version: str) -> Iterator[str]:
    version_numbers = {version, version.removesuffix(".0")}
    for name_suffix, version_prefix, number in product(
        ("", "License"), ("", "v", "version"), version_numbers
    ):
        yield f"{name} {name_suffix} {version_prefix} {number}"
    yield f"{name} {version} License"
    if name.startswith("Creative Commons"):
        yield f"{name} {version} International License"


def _build_licence_names() -> dict[str, list[str]]:
    """Map each SPDX identifier to all known names for that licence."""
    names = defaultdict(list)
    for spdx_prefix, versions, aliases in _LICENCE_FAMILIES:
        for version, name in product(versions or [None], (spdx_prefix, *aliases)):
            spdx_id = f"{spdx_prefix}-{version}" if version else spdx_prefix
            names[spdx_id] += (
                _generate_versioned_names(name, version)
                if version
                else (name, f"{name} License")
            )
    return names


def _generate_notices() -> Iterator[tuple[str, str]]:
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    prefixes = [" ".join(words) for words in product(*_NOTICE_PREFIXES)]
    for spdx_id, names in _build_licence_names().items():
        yield from (
            (spdx_id, f"{prefix} {name}.") for prefix, name in product(prefixes, names)
        )
        for suffix in ("", "-only", "-or-later") if "GPL" in spdx_id else ("",):
            yield spdx_id + suffix, f"SPDX-License-Identifier: {spdx_id}{suffix}"


def _generate_short_variants(spdx_id: str, text: str) -> set[str]:
    """Return each wording of a short licence, with its title line removed or replaced by each common title."""
    original_title, _, body = text.partition("\n")
    names = (
        original_title,
        *_build_licence_names()[spdx_id],
        *_TITLE_ALIASES.get(spdx_id, ()),
    )
    titles = ["", *map(" ".join, product(("", "The"), names, ("", f"({spdx_id})")))]
    bodies = (body, body.replace(*_WORDING_VARIANTS.get(spdx_id, ("", ""))))
    return set(map("\n".join, product(titles, bodies)))


def _generate_long_variants(text: str) -> set[str]:
    """Return a long licence in full, and truncated before and after its end-of-terms marker."""
    terms, end_marker, _ = text.partition(_END_OF_TERMS)
    return {text, terms, terms + end_marker}


def _load_full_texts() -> Iterator[tuple[str, str]]:
    """Yield (SPDX identifier, text) for each commonly published variant of the licences in ``licence_texts``."""
    for file in (resources.files(__package__) / "licence_texts").iterdir():
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        variants = (
            _generate_long_variants(text)
            if name.endswith(_LONG_SUFFIX)
            else _generate_short_variants(name, text)
        )
        yield from ((name.removesuffix(_LONG_SUFFIX), variant) for variant in variants)


def load_known_licences(spark: SparkSession) -> DataFrame:
    """Load the default catalogue: a row for each known ``text`` of each ``licence`` (an SPDX identifier)."""
    licences, texts = zip(*_load_full_texts(), *_generate_notices())
    return spark.createDataFrame(
        pa.table({"licence": licences, "text": texts})
    ).repartition("text")


def read_licence_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from ``<licence>.txt`` files, such as the SPDX list's, to union with the default catalogue."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    name = regexp_replace(col("_metadata.file_name"), r"\.txt$", "")
    return files.select(name.alias("licence"), col("value").alias("text"))
