"""Default templates for the licence scanner."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence notice template for fuzzy matching.

    `key_phrases` must match exactly; if there are none, the whole text must. `not_before` lists
    words that must not follow the match, because they would indicate a different licence.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    not_before: str = ""


# Unversioned licence family names.
LICENSE_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)


def _gnu_notice(label: str, name: str, version: str) -> Template:
    text = (
        f"is free software: you can redistribute it and/or modify it under the terms of the {name} "
        f"as published by the Free Software Foundation, either version {version} of the License"
    )
    return Template(label, text, (name, f"version {version} of"))


def _creative_commons(prefix: str, nc: str, nd: str, sa: str) -> tuple[Template, ...]:
    """Build templates for the restricted CC licences. `nd` holds space-separated spellings."""
    suffixes = [("sa", sa), *(("nd", spelling) for spelling in nd.split())]
    return (
        Template("cc-by-nc", f"{prefix}-{nc}", not_before=f"{nd} {sa}"),
        *(Template(f"cc-by-{code}", f"{prefix}-{term}") for code, term in suffixes),
        *(
            Template(f"cc-by-nc-{code}", f"{prefix}-{nc}-{term}")
            for code, term in suffixes
        ),
    )


def _spdx_line(identifier: str, not_before: str = "") -> Template:
    line = f"SPDX-License-Identifier: {identifier}"
    return Template(identifier.lower(), line, not_before=not_before)


# SPDX identifiers of common licences. The GNU ones also match their -only and -or-later forms.
_SPDX_IDENTIFIERS = """
    0BSD AGPL-3.0 Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC-BY-4.0 EPL-1.0 EPL-2.0 EUPL-1.2
    GPL-2.0 GPL-3.0 ISC LGPL-2.1 LGPL-3.0 MIT-0 MPL-2.0 Unlicense Zlib
""".split()

# Standard grant text and short names for each licence.
LICENSE_NOTICES = (
    _gnu_notice("gpl-2.0", "GNU General Public License", "2"),
    _gnu_notice("gpl-3.0", "GNU General Public License", "3"),
    _gnu_notice("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    _gnu_notice("lgpl-3.0", "GNU Lesser General Public License", "3"),
    _gnu_notice("agpl-3.0", "GNU Affero General Public License", "3"),
    Template(
        "gpl-2.0",
        "licensed under the GNU General Public License, version 2",
        ("GNU General Public License", "version 2"),
    ),
    Template(
        "gpl-3.0",
        "licensed under the GNU General Public License, version 3",
        ("GNU General Public License", "version 3"),
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache", "2.0"),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    Template(
        "cc-by-4.0",
        "licensed under a Creative Commons Attribution 4.0 International License",
        ("Creative Commons Attribution 4.0",),
    ),
    *_creative_commons("CC BY", "NC", "ND", "SA"),
    *_creative_commons(
        "Creative Commons Attribution",
        "NonCommercial",
        "NoDerivatives NoDerivs",
        "ShareAlike",
    ),
    Template("cc0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved"),
    _spdx_line("MIT", not_before="0"),
    *map(_spdx_line, _SPDX_IDENTIFIERS),
)
