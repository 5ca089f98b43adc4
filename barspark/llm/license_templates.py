"""Text templates for license detection. Square brackets mark required key phrases."""

# Names of common licenses, as (label, template) pairs.
LICENSE_NAMES = (
    ("gpl", "[GNU General Public License]"),
    ("apache", "[Apache License]"),
    ("cc-by", "[CC BY]"),
    ("mit", "[MIT License]"),
)

# Official file notices and common short forms, as (label, template) pairs.
LICENSE_NOTICES = (
    ("agpl", "[GNU Affero General Public License]"),
    ("all-rights-reserved", "[All rights reserved]"),
    ("apache-2.0", "Licensed under the [Apache License], [Version 2.0]"),
    (
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    (
        "bsd-3-clause",
        "nor the names of its contributors may be used to [endorse or promote] products derived "
        "from this software without specific [prior written permission]",
    ),
    ("bsl-1.0", "Distributed under the [Boost Software License], Version 1.0"),
    ("cc-by", "licensed under a [Creative Commons Attribution]"),
    ("cc-by-nc", "[CC BY-NC]"),
    ("cc-by-nc", "Creative Commons [Attribution-NonCommercial]"),
    ("cc-by-nd", "[CC BY-ND]"),
    ("cc-by-sa", "[CC BY-SA]"),
    ("cc-by-sa", "Creative Commons [Attribution-ShareAlike]"),
    ("cc0-1.0", "[CC0 1.0] Universal"),
    ("epl", "made available under the terms of the [Eclipse Public License]"),
    ("gpl-2.0", "[GNU General Public License, version 2]"),
    (
        "gpl-2.0",
        "you can redistribute it and/or modify it under the terms of the [GNU General Public "
        "License] as published by the Free Software Foundation; either [version 2] of the License",
    ),
    ("gpl-3.0", "[GNU General Public License, version 3]"),
    (
        "gpl-3.0",
        "you can redistribute it and/or modify it under the terms of the [GNU General Public "
        "License] as published by the Free Software Foundation, either [version 3] of the License",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose "
        "[with or without fee] is [hereby granted]",
    ),
    ("lgpl", "[GNU Lesser General Public License]"),
    (
        "mit",
        "[Permission is hereby granted], [free of charge], to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
    ),
    ("mpl-2.0", "is subject to the terms of the [Mozilla Public License], v. [2.0]"),
    (
        "unlicense",
        "This is [free and unencumbered] software released into the [public domain]",
    ),
)
