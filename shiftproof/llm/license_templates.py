"""Text templates used to detect licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference text that identifies the license `label`.

    Short license names are only meaningful as exact phrases, so they must match `verbatim`.
    Longer notices use fuzzy matching, which tolerates reflowed or slightly reworded text.
    """

    label: str
    text: str
    verbatim: bool = False


SOFTWARE_LICENSE_NAMES = (
    Template("mit", "MIT License", verbatim=True),
    Template("apache", "Apache License", verbatim=True),
    Template("gpl", "General Public License", verbatim=True),
)

OTHER_NAMES = (
    Template("agpl", "Affero General Public License", verbatim=True),
    Template("lgpl", "Lesser General Public License", verbatim=True),
    Template("mpl", "Mozilla Public License", verbatim=True),
    Template("bsd", "BSD License", verbatim=True),
    Template("cc-by", "CC BY 4.0", verbatim=True),
    Template("cc-by-sa", "CC BY-SA", verbatim=True),
    Template("cc-by-nc", "CC BY-NC", verbatim=True),
    Template("cc-by-nd", "CC BY-ND", verbatim=True),
    Template("cc0", "CC0 1.0", verbatim=True),
    Template("proprietary", "All rights reserved", verbatim=True),
)

# The opening sentences of each license's standard notice.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    Template(
        "apache",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in "
        "compliance with the License",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = (*SOFTWARE_LICENSE_NAMES, *OTHER_NAMES, *NOTICES)
