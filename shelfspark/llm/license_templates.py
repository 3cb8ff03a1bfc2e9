"""Default templates for licence detection.

Templates are standard public licence notices or their most distinctive sentences. Square brackets
mark key phrases, which must appear verbatim in a document.
"""

from typing import NamedTuple


class Template(NamedTuple):
    """Text that grants or names a licence. Text without brackets is a single key phrase."""

    label: str
    text: str


# Unversioned names of the three most common licence families.
FAMILY_NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# Licence names that specify a version or variant.
VERSIONED_NAMES = (
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template("bsd-2-clause", "BSD 2-Clause"),
    Template("bsd-3-clause", "BSD 3-Clause"),
    Template("cc0-1.0", "CC0 1.0"),
)

# Creative Commons licence abbreviations and their full names.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_NAMES = tuple(
    Template(f"cc-{short_name.lower()}-{version}", f"{name} {version}")
    for short_name, full_name in _CREATIVE_COMMONS_TERMS.items()
    for version in ("3.0", "4.0")
    for name in (f"CC {short_name}", f"Creative Commons {full_name}")
)

# SPDX identifier tags that the name templates above do not already match.
SPDX_TAGS = tuple(
    Template(spdx_id.lower(), f"SPDX-License-Identifier: {spdx_id}")
    for spdx_id in (
        "MIT",
        "ISC",
        "Zlib",
        "Unlicense",
        "Apache-2.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "AGPL-3.0",
        "MPL-2.0",
    )
)

_FREE_SOFTWARE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the [GNU General Public License] as published by the Free Software Foundation, either "
    "[version {}] of the License, or (at your option) any later version."
)
_REDISTRIBUTION = (
    "Redistributions in [binary form must reproduce] the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the {}"
)

# Licence grants and conditions. Text outside the key phrases is fuzzy-matched.
NOTICES = (
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "[without restriction], including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software [for any purpose with or "
        "without fee] is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to [alter it and redistribute it freely], subject to the "
        "following restrictions",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]. Anyone is "
        "free to copy, modify, publish, use, compile, sell, or distribute this software",
    ),
    Template(
        "apache-2.0",
        "you may not use this file except [in compliance with the License]. You may obtain a copy "
        "of the License at http://www.[apache.org/licenses/LICENSE-2.0]",
    ),
    Template("gpl-2.0", _FREE_SOFTWARE.format(2)),
    Template("gpl-3.0", _FREE_SOFTWARE.format(3)),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "bsd-2-clause",
        _REDISTRIBUTION.format("[distribution. THIS SOFTWARE IS PROVIDED]"),
    ),
    Template(
        "bsd-3-clause", _REDISTRIBUTION.format("distribution. 3. [Neither the name of]")
    ),
)

TEMPLATES = (
    *FAMILY_NAMES,
    *VERSIONED_NAMES,
    *CREATIVE_COMMONS_NAMES,
    *SPDX_TAGS,
    *NOTICES,
)
