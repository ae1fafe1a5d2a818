"""Names and standard notices used to identify license families."""

# Names of each license family as they appear in notices.
LICENSE_NAMES = {
    "Apache": ("Apache License, Version 2.0", "Apache License", "Apache-2.0"),
    "MIT": ("MIT License", "Expat License"),
    "BSD": (
        "BSD License",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "BSD-3-Clause",
    ),
    "ISC": ("ISC License",),
    "MPL": ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
    ),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0"),
    "GFDL": ("GNU Free Documentation License", "GFDL-1.3"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": ("CC BY-SA", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike"),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ),
    "Public-Domain": ("CC0 1.0", "Creative Commons Zero", "Unlicense"),
}

# Phrases that precede the license name in a one-line notice.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under the",
    "This work is licensed under the",
    "Distributed under the terms of the",
    "Text is available under a",
    "License:",
    "SPDX-License-Identifier:",
)

# Sentences from each family's standard license text and file headers.
LICENSE_NOTICES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file"
        " except in compliance with the License.",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "The above copyright notice and this permission notice shall be included in all copies",
        "SPDX-License-Identifier: MIT",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification",
        "Redistributions of source code must retain the above copyright notice",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "GFDL": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of"
        " the GNU Free Documentation License",
    ),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike 4.0 International License",),
    "CC-BY-ND": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "Public-Domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
    "Proprietary": (
        "All rights reserved.",
        "Copyright (c) the authors. All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential.",
    ),
}

# Synthetic sentences that use license vocabulary but grant no license of a known family.
HARD_NEGATIVES = (
    *(f"{prefix} Example Community License, version 2.0" for prefix in NOTICE_PREFIXES),
    *(f"{prefix} Example Public License 3.0" for prefix in NOTICE_PREFIXES),
    "A fishing license is required for all visitors.",
    "The park is open to the general public free of charge.",
    "The lecture was given at MIT.",
    "The site runs on an Apache web server, version 2.4.",
    "The GNU compiler also builds on BSD systems.",
    "All seats are reserved.",
    "All people have the same rights.",
    "These rights are granted by law, and some are reserved to the states.",
    "The report was released under pressure from the public.",
    "Permission to use the hall is granted by the office.",
    "Send a copy by mail and cc the authors.",
    "The domain of this function is 0 to 1.",
    "Version 4.0 of the software is available with source code and documentation.",
    "Attribution of this creative work is disputed in the Commons.",
    "The lesser of the two was published by the library.",
)
