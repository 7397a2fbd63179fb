"""Known licence texts and one-line notices, each with its SPDX identifier."""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_TERMS = [
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
]


def bsd(terms: int, numbered: bool, liable: str) -> str:
    """The BSD licence with its first ``terms`` conditions; ``liable`` is who refuses liability."""
    return "\n".join([
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        *[f"{i}. {term}" if numbered else f"* {term}" for i, term in enumerate(BSD_TERMS[:terms], 1)],
        f"""THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT {liable} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""])


KNOWN_TEXTS = [
    ("MIT", MIT),
    ("MIT", "MIT License\n" + MIT),
    ("MIT", "The MIT License\n" + MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", ISC),
    ("ISC", "ISC License\n" + ISC),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2."),
    ("LGPL-2.1-only", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0-only", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    *[(name, f"SPDX-License-Identifier: {name}") for name in (
        "BSD-2-Clause", "BSD-3-Clause", "MPL-1.1", "MPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-or-later",
        "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "CC0-1.0", "CC-BY-4.0",
        "CC-BY-SA-4.0", "CC-BY-NC-4.0")],
    *[(f"BSD-{terms}-Clause", title + bsd(terms, numbered, liable))
      for terms in (2, 3) for title in ("", f"BSD {terms}-Clause License\n")
      for numbered in (True, False) for liable in ("HOLDER", "OWNER")],
]

# Digests of long texts in the canonical form of ``licences``: with and without what follows the terms,
# with either form of web addresses and, where the text has one, the publisher's former street address.
KNOWN_DIGESTS = [
    ("Apache-2.0", "32653b116750b9ab0af5f2fd2706a9433223a0bd4a687f31ea749de298d68782"),
    ("Apache-2.0", "4f1e37198edb7e5a63328e16b81e145d475645aeb35c809e526f9af5015d1f3a"),
    ("Apache-2.0", "c11bc29a5b66813d5cf7a59138b5b3d4886e4d4853ddda525bff01e88e519c94"),
    ("Apache-2.0", "d67ef8ce7761d6734056993f988989e178e9ccf1079ac7383dac492351fd2480"),
    ("Apache-2.0", "fbd047664209fb6efc4cb997386f78517d3bf4534afefb2f438eaaaf5904833b"),
    ("Apache-2.0", "fc80b7ed8bfd5626bdfc195784599d2153ef89985ff77c189acf5b7760b92468"),
    ("Artistic-1.0-Perl", "8164b21e2796b116641862c3b38f4f2fb29c9f7edb992db45696e603682c1de1"),
    ("BSD-3-Clause", "126ca14d4d894d0ff23b5208e802da9ae47f7d64572fb54c5e7efae650258dea"),
    ("CC0-1.0", "beef062bd7e47dbddef64827996bc54c3e8ae22acc2a30771c09c952c3566934"),
    ("GFDL-1.2-only", "36b118c0a810e92b04e62e1f73bab34377afe4d71994a7e083f99bf6b6bf3824"),
    ("GFDL-1.2-only", "ad721bbb5f081eabc7c4567f7b69d0e8b48a685cafa31a518261f9d281151398"),
    ("GFDL-1.2-only", "ba2f4c7497fb6a3f2b0cc39e5227ec6fb75a538a4543bc0dd8cf5eaf8da03ac8"),
    ("GFDL-1.2-only", "c7e47464c7a2e169cdf49dcce0946580f9d9df4b7154b27b8344d10fa10f37f1"),
    ("GFDL-1.3-only", "9926d0b1dd859e07ad3ce8504cbb96ff156555ab5771678de7cbc061af49fa2f"),
    ("GFDL-1.3-only", "a3622e6e1312cd4902c1b581c1bb318f10a17daf9899237eaf28f69eea0522d9"),
    ("GPL-1.0-only", "1f84917b2b51edc3a5d4ba0a58c9d87952fcc5ddb7254b4abc7042f3b5a22ece"),
    ("GPL-1.0-only", "20c6c55cf226a19bcc3f2aa9f70965c4b63f233610695c4ff2872f4deb85e468"),
    ("GPL-1.0-only", "424fbb2f7b34a48956a5b005d70e18c9016354974dbe78ad6fafb2704d07245a"),
    ("GPL-1.0-only", "5725761bcce6b065e3341d5b79749cdd7d0cacea76e005aef3476e5acd13c77b"),
    ("GPL-1.0-only", "d94fdd9f45d102eb59a44765452c737b2841e024511a41efe8a79432d4595b29"),
    ("GPL-1.0-only", "feb7b4410ce36512c530f01489e0d26b885f5d66833ec5eb6ec75dcb2948957d"),
    ("GPL-2.0-only", "0a9b9e1ad6765f2e1118ef8542ad2bce1ded87fdd1d3928e552da3977c3f6d9f"),
    ("GPL-2.0-only", "4b6caa7008b210546b80942167f8eeaa2736ce65f305ccd855f56c626a636d99"),
    ("GPL-2.0-only", "52a01c5d1a9d9c7f52423d99a19ed5de3eeb46e2ac5c220ba935538aa8e9a548"),
    ("GPL-2.0-only", "5d6a423ede465ff0e42dfdd0feaf98986b9923098d2354e4e4f0d5a01936e4d5"),
    ("GPL-2.0-only", "9f1a2ccc59cc6c798613e8578b3a8fcea56207951fa1c66fdfb089736cb73464"),
    ("GPL-2.0-only", "fde851835814498d3fe3d2cc52062e70a7bcfe5d0077528644685743a6b6cd5b"),
    ("GPL-3.0-only", "13e565ddefa6df958638b10b5b2160fa553c73c481c00f67345501279e0b696c"),
    ("GPL-3.0-only", "50d819e74800eaafc2a7af9fd9c0786b3ab77357b1345a508c633223c4885841"),
    ("GPL-3.0-only", "abd0e659f357ea423de09f08a87ad5735fe4256f11851c501cf206997c6a7366"),
    ("GPL-3.0-only", "cf178e4597a8c6b452f06ca29cf55f8bfd859dadf4bec615dd95d324ebf9e584"),
    ("LGPL-2.0-only", "031c87ff54bc8f0f9178997aea8a4f0c2c0deacc1034213da6044956fe8229b7"),
    ("LGPL-2.0-only", "0ec97649a3f61f3e23bd961343270ee6cf46a72fa04326a88ef4c23b97331d82"),
    ("LGPL-2.0-only", "190bfad1f0fe172f3659c0539a18513fd9c1c6a4d01d03986a7fe91c3b6e8ccb"),
    ("LGPL-2.0-only", "c4718b559110f57f394512dbcedc0ddf25e512c478ca8581e2bf68bffad10680"),
    ("LGPL-2.0-only", "d775851d8911d4e9b8bad6cba745ce8535e4c86172955554bd66f7e02279a62f"),
    ("LGPL-2.0-only", "f8699456627c501df83fd26319fb3450c0809270897ae7c2901f7aeb57662003"),
    ("LGPL-2.1-only", "0d71a2ccfd38920ce7dbfc1880ab58dc4fea774f79091fcc84c857457b71c9ca"),
    ("LGPL-2.1-only", "82387ff0573966deb4140bb957efc97953c4c708c29039b1135bf2024d960767"),
    ("LGPL-2.1-only", "8aba03347cf7241dd6e3921309a7ce325488e34513e37523212c827c591eb31a"),
    ("LGPL-2.1-only", "8b66372135dfe4ed57a74701b8c9a46ef27b8509ebd9f88acfb322ba9d6cf351"),
    ("LGPL-2.1-only", "b6040ae307f624421d5b107ec47603a8efde5379fe7cbb7574d9ae3f5ae516cb"),
    ("LGPL-2.1-only", "fafc62b74cb67a92f2c319097ac9d9d46388c8e54a715564936afb7cb3d83333"),
    ("LGPL-3.0-only", "7c24cdeb1c41dd156b089f9d692de1f93e471eaa67a9b067fa3e562f1ba6e164"),
    ("MPL-1.1", "65e16ec75ba1b790023ef204731e1fbb8e5e8668ae1beafbe96d625b1ed6e715"),
    ("MPL-1.1", "e08e88e5154da1efd7cd0fa30f613971f2d1219cdf4421dfe4e5499949845fb5"),
    ("MPL-2.0", "830f47dd18c6bab5112caf36e623970edc3055d50b5231809603e4f4f83605b1"),
    ("MPL-2.0", "93fe6c34b88b3c315c2a8cedd635434332c37ddfde0f6c1586bdb671a6cf5f1a"),
]
