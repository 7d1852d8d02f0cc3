"""Text templates matched by the license scanner."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license `label` and the `wording` to match. Square brackets mark required key phrases."""

    label: str
    wording: str


# License family names.
FAMILY_NAME_TEMPLATES = (
    LicenseTemplate("mit", "[MIT License]"),
    LicenseTemplate("apache", "[Apache License]"),
    LicenseTemplate("gpl", "[General Public License]"),
)

# Excerpts from common public licenses and their standard notices.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " [without restriction]",
    ),
    LicenseTemplate("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    *(
        LicenseTemplate(f"gpl-{version}.0", wording)
        for version in (2, 3)
        for wording in (
            f"under the [GNU General Public License, version {version}]",
            "under the terms of the [GNU General Public License] as published by the Free Software"
            f" Foundation, either [version {version}] of the License",
        )
    ),
    LicenseTemplate("lgpl", "GNU [Lesser General Public License]"),
    LicenseTemplate("agpl", "GNU [Affero General Public License]"),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are"
        " permitted] provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with"
        " or without fee] is hereby granted",
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    LicenseTemplate("cc0-1.0", "[CC0 1.0]"),
    *(
        LicenseTemplate(f"cc-{code}-4.0", wording)
        for code, terms in (
            ("by", "Attribution"),
            ("by-sa", "Attribution-ShareAlike"),
            ("by-nd", "Attribution-NoDerivatives"),
            ("by-nc", "Attribution-NonCommercial"),
            ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
            ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
        )
        for wording in (f"[CC {code} 4.0]", f"[Creative Commons {terms} 4.0]")
    ),
    LicenseTemplate("all-rights-reserved", "[All rights reserved]"),
)

TEMPLATES = FAMILY_NAME_TEMPLATES + NOTICE_TEMPLATES
