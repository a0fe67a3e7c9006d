"""Text templates for common licenses and license notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license's SPDX identifier, its template text, and the ``essential`` words that every match must contain."""

    license: str
    text: str
    essential: str = ""


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}
General Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

# Maps each GNU license to its variant name and version.
_GNU_LICENSES = {
    "GPL-2.0": ("", "2"),
    "GPL-3.0": ("", "3"),
    "LGPL-2.1": ("Lesser", "2.1"),
    "LGPL-3.0": ("Lesser", "3"),
    "AGPL-3.0": ("Affero", "3"),
}
# Maps each Creative Commons license abbreviation to its full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _build_gnu_templates(
    spdx_id: str, variant: str, version: str
) -> list[LicenseTemplate]:
    notice = f"This work is licensed under the GNU {variant} General Public License, version {version}."
    return [
        LicenseTemplate(spdx_id, text, f"GNU {variant} {version}")
        for text in (_GNU.format(kind=variant, version=version), notice)
    ]


def _build_creative_commons_templates(
    abbreviation: str, full_name: str
) -> list[LicenseTemplate]:
    full_notice = f"This work is licensed under a Creative Commons {full_name} 4.0 International License."
    return [
        LicenseTemplate(
            f"CC-{abbreviation}-4.0",
            f"Licensed under CC {abbreviation} 4.0.",
            f"CC {abbreviation} 4",
        ),
        LicenseTemplate(
            f"CC-{abbreviation}-4.0", full_notice, f"Commons {full_name} 4"
        ),
    ]


TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("MIT", "Released under the MIT License.", "MIT"),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("BSD-2-Clause", _BSD),
    LicenseTemplate("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse"),
    LicenseTemplate("Apache-2.0", _APACHE, "Apache 2"),
    LicenseTemplate(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache 2"
    ),
    LicenseTemplate("MPL-2.0", _MOZILLA, "Mozilla 2"),
    LicenseTemplate("Unlicense", _UNLICENSE),
    LicenseTemplate("CC0-1.0", "This work is marked with CC0 1.0 Universal.", "CC0"),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        template
        for spdx_id, (variant, version) in _GNU_LICENSES.items()
        for template in _build_gnu_templates(spdx_id, variant, version)
    ),
    *(
        template
        for abbreviation, full_name in _CREATIVE_COMMONS.items()
        for template in _build_creative_commons_templates(abbreviation, full_name)
    ),
)
