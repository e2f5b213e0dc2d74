"""Text templates for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text for a label. Phrases must match word for word; notices allow fuzzy matches."""

    label: str
    text: str
    is_phrase: bool = False


# The names of the four licenses that every scan reports on.
CORE_PHRASES = (
    LicenseTemplate("gpl", "GNU General Public License", is_phrase=True),
    LicenseTemplate("apache", "Apache License", is_phrase=True),
    LicenseTemplate("cc-by", "CC BY", is_phrase=True),
    LicenseTemplate("mit", "MIT License", is_phrase=True),
)

# Additional license names and terms that restrict reuse.
MORE_PHRASES = (
    LicenseTemplate("agpl", "GNU Affero General Public License", is_phrase=True),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", is_phrase=True),
    LicenseTemplate("gfdl", "GNU Free Documentation License", is_phrase=True),
    LicenseTemplate("mpl", "Mozilla Public License", is_phrase=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", is_phrase=True),
    LicenseTemplate("cc-by-nd", "CC BY-ND", is_phrase=True),
    LicenseTemplate("cc-by-sa", "CC BY-SA", is_phrase=True),
    LicenseTemplate("rights-reserved", "All rights reserved", is_phrase=True),
)

# The opening text of each license's official notice.
NOTICES = (
    LicenseTemplate(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    LicenseTemplate(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    ),
    LicenseTemplate(
        "gpl",
        """you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation""",
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    LicenseTemplate(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    LicenseTemplate(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software""",
    ),
)

TEMPLATES = CORE_PHRASES + MORE_PHRASES + NOTICES
