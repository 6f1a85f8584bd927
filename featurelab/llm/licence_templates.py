"""Text templates used to identify licence families."""

# Format strings for declaring that a work is under a named licence.
STATEMENTS = (
    "Licensed under {}",
    "Released under {}",
    "Available under {}",
    "Distributed under the terms of {}",
    "This work is licensed under {}",
)

# Name variants for each family, substituted into STATEMENTS.
NAMES = {
    "MIT": ("the MIT License",),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
        "the Apache License",
    ),
    "BSD": ("the BSD License", "the BSD 2-Clause License", "the BSD 3-Clause License"),
    "GPL": ("the GNU General Public License", "the GNU GPL", "the GPL"),
    "LGPL": ("the GNU Lesser General Public License", "the GNU LGPL", "the LGPL"),
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL", "the AGPL"),
    "MPL": ("the Mozilla Public License", "the MPL"),
    "CC-BY": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA": ("CC BY-SA", "a Creative Commons Attribution-ShareAlike License"),
    "CC-BY-NC": ("CC BY-NC", "a Creative Commons Attribution-NonCommercial License"),
    "CC-BY-ND": ("CC BY-ND", "a Creative Commons Attribution-NoDerivatives License"),
    "public-domain": ("CC0", "the Unlicense"),
}

# SPDX identifiers for each family.
IDENTIFIERS = {
    "MIT": ("MIT",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "GPL": ("GPL-2.0", "GPL-3.0"),
    "LGPL": ("LGPL-2.1", "LGPL-3.0"),
    "AGPL": ("AGPL-3.0",),
    "MPL": ("MPL-2.0",),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

# Distinctive excerpts from the licence texts and their standard notices.
PASSAGES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    **{
        family: (
            f"you can redistribute it and/or modify it under the terms of {NAMES[family][0]} as"
            " published by the Free Software Foundation",
        )
        for family in ("GPL", "LGPL", "AGPL")
    },
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced without the prior written permission",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ),
}

# Sentences that share vocabulary with the templates but are not licence statements.
HARD_NEGATIVES = (
    "She studied at MIT and has a license to practise medicine",
    "The Apache helicopter was released from service",
    "Version 2.0 of the Apache web server is available",
    "The general public may not use this entrance",
    "The prisoners were released under the terms of the treaty",
    "This bar is licensed under the liquor act",
    "A gnu is an antelope, and the lesser kudu is another",
    "All seats are reserved, and the rights of passengers apply",
    "The creative use of the commons was published by the foundation",
    "Copies are distributed free of charge to any person, with a cc by mail",
    "The Mozilla browser and this software run on BSD",
    "This work is in a public place, and the domain is dedicated to it",
)


def standard_templates() -> dict[str, list[str]]:
    """Return all built-in template texts, keyed by licence family."""
    return {
        family: [
            *(
                statement.format(name)
                for name in NAMES.get(family, ())
                for statement in STATEMENTS
            ),
            *(
                f"SPDX-License-Identifier: {name}"
                for name in IDENTIFIERS.get(family, ())
            ),
            *PASSAGES.get(family, ()),
        ]
        for family in {**NAMES, **PASSAGES}
    }
