"""Templates for common licenses and license notices, in the syntax of `starmart.llm.markup`."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A pattern that assigns `label` to matching texts. `kind` is 'mention' (a family name), 'notice' or 'terms'."""

    label: str
    kind: str
    markup: str


MENTIONS = (
    LicenseTemplate("gpl", "mention", "GNU General Public License"),
    LicenseTemplate("apache", "mention", "Apache License"),
    LicenseTemplate("cc-by", "mention", "CC BY"),
    LicenseTemplate("mit", "mention", "MIT License"),
)

# GNU licenses as (label, qualifier before 'General', versions).
_GNU_LICENSES = (
    ("gpl", "", ("2", "3")),
    ("lgpl", "{Lesser|Library}", ("2.1", "3")),
    ("agpl", "Affero", ("3",)),
)
# Creative Commons conditions beyond attribution, as label suffixes and full names.
_NON_COMMERCIAL = "{NonCommercial|Non Commercial}"
_NO_DERIVATIVES = "{NoDerivatives|NoDerivs|No Derivatives}"
_SHARE_ALIKE = "{ShareAlike|Share Alike}"
_CREATIVE_COMMONS_CONDITIONS = {
    "": "",
    "-sa": _SHARE_ALIKE,
    "-nd": _NO_DERIVATIVES,
    "-nc": _NON_COMMERCIAL,
    "-nc-sa": f"{_NON_COMMERCIAL} {_SHARE_ALIKE}",
    "-nc-nd": f"{_NON_COMMERCIAL} {_NO_DERIVATIVES}",
}


def _build_gnu_notice(family: str, qualifier: str, version: str) -> LicenseTemplate:
    markup = f"""GNU {qualifier} General Public License [as published by the Free Software Foundation] [either]
        {{version {version}|v {version}|v{version}}} [of the License] [or (at your option) any later version]"""
    return LicenseTemplate(f"{family}-{float(version)}", "notice", markup)


def _build_creative_commons_notice(
    suffix: str, conditions: str, version: str
) -> LicenseTemplate:
    markup = f"{{CC BY{suffix}|Creative Commons Attribution {conditions}}} [License] [version] {version}"
    return LicenseTemplate(f"cc-by{suffix}-{version}", "notice", markup)


NOTICES = (
    *(
        _build_gnu_notice(family, qualifier, version)
        for family, qualifier, versions in _GNU_LICENSES
        for version in versions
    ),
    *(
        _build_creative_commons_notice(*variant, version)
        for variant in _CREATIVE_COMMONS_CONDITIONS.items()
        for version in ("2.0", "3.0", "4.0")
    ),
    LicenseTemplate(
        "apache-2.0",
        "notice",
        """[Licensed under the] Apache License, {[Version] 2.0|v2.0}
        [(the "License"); you may not use this {3} except in compliance with the License]""",
    ),
    LicenseTemplate(
        "mit",
        "notice",
        "{Licensed|Released|Distributed|Available} under [the terms of] the MIT License",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "notice",
        "[This Source Code Form is subject to the terms of the] Mozilla Public License, [version|v.] 2.0",
    ),
    LicenseTemplate("cc0-1.0", "notice", "{CC0|Creative Commons Zero} 1.0 [Universal]"),
    LicenseTemplate(
        "all-rights-reserved", "notice", "[Copyright {12}] All rights reserved"
    ),
)

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    [{1}] Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer.
    [{1}] Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = """[{1}] Neither the {name|names} of {12} nor the names of {its|their} contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY {12} "AS IS" AND ANY {EXPRESS|EXPRESSED} OR IMPLIED WARRANTIES'

TERMS = (
    LicenseTemplate(
        "mit",
        "terms",
        """[Copyright {15}] Permission is hereby granted, free of charge, to any person obtaining a copy of this
        {software|work} and associated documentation files (the {2}), to deal in the {2} without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
        sell copies of the {2}, and to permit persons to whom the {2} is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice [(including the next paragraph)] shall be
        included in all copies or substantial portions of the {2}. THE {2} IS PROVIDED "AS IS", WITHOUT WARRANTY OF
        ANY KIND""",
    ),
    LicenseTemplate("bsd-2-clause", "terms", f"{_BSD_CLAUSES} {_BSD_DISCLAIMER}"),
    LicenseTemplate(
        "bsd-3-clause", "terms", f"{_BSD_CLAUSES} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"
    ),
    LicenseTemplate(
        "isc",
        "terms",
        """Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND {8} {DISCLAIMS|DISCLAIM} ALL WARRANTIES""",
    ),
    LicenseTemplate(
        "unlicense",
        "terms",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software""",
    ),
)

TEMPLATES = MENTIONS + NOTICES + TERMS
