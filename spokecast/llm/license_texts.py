"""License names and standard notices used to detect common licenses."""

from __future__ import annotations

# Names of the three most common software licenses, keyed by label.
COMMON_LICENSE_NAMES = {
    "mit": "MIT License",
    "apache": "Apache License",
    "gpl": "General Public License",
}

# Other short phrases that declare a license or reserve all rights.
OTHER_LICENSE_NAMES = {
    "agpl": "Affero General Public License",
    "all-rights-reserved": "All rights reserved",
    "bsd": "BSD License",
    "cc-by": "CC BY 4.0",
    "cc-by-nc": "CC BY-NC",
    "cc-by-nd": "CC BY-ND",
    "cc-by-sa": "CC BY-SA",
    "cc0": "CC0 1.0",
    "lgpl": "Lesser General Public License",
    "mpl": "Mozilla Public License",
}

_GNU_NOTICE_TEMPLATE = """This program is free software: you can redistribute it and/or modify it under the terms of
    the GNU {} Public License as published by the Free Software Foundation, either version 3 of the
    License, or (at your option) any later version."""
_CREATIVE_COMMONS_NOTICE_TEMPLATE = (
    "This work is licensed under a Creative Commons {} 4.0 International License."
)

# The standard grant notice that each license asks authors to include in their work.
LICENSE_NOTICES = {
    "agpl": _GNU_NOTICE_TEMPLATE.format("Affero General"),
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    "cc-by": _CREATIVE_COMMONS_NOTICE_TEMPLATE.format("Attribution"),
    "cc-by-nc": _CREATIVE_COMMONS_NOTICE_TEMPLATE.format("Attribution-NonCommercial"),
    "cc-by-nc-nd": _CREATIVE_COMMONS_NOTICE_TEMPLATE.format(
        "Attribution-NonCommercial-NoDerivatives"
    ),
    "cc-by-nc-sa": _CREATIVE_COMMONS_NOTICE_TEMPLATE.format(
        "Attribution-NonCommercial-ShareAlike"
    ),
    "cc-by-nd": _CREATIVE_COMMONS_NOTICE_TEMPLATE.format("Attribution-NoDerivatives"),
    "cc-by-sa": _CREATIVE_COMMONS_NOTICE_TEMPLATE.format("Attribution-ShareAlike"),
    "gpl": _GNU_NOTICE_TEMPLATE.format("General"),
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "lgpl": _GNU_NOTICE_TEMPLATE.format("Lesser General"),
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}
