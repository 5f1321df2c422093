"""Boilerplate lines of made-up texts."""

from feewise.llm import quality


def test_boilerplate_phrases_inside_sentences_stay(spark):
    prose = ["The library keeps a printed catalog in the reading room, where", "visitors saw a design in blue glass above the old sign in front of",
             "the door. She baked a cookie for each guest and wrote a little", "JavaScript for the museum page before the evening began.", "Home at last, they read on."]
    furniture = ["All rights reserved.", "Log in", "Sign up | Log in", "We use cookies to improve your experience.", "Subscribe to our newsletter!",
                 "(c) 2020 Acme. All rights reserved.", "Please enable JavaScript to view this page.",
                 "This website uses cookies to improve your browsing experience. Accept all cookies | Cookie settings | Privacy policy | Terms of use",
                 "Home", "About us", "Contact"]
    docs = spark.createDataFrame([(1, "\n".join([*prose[:2], *furniture, *prose[2:]]))], "doc_id long, text string")
    assert quality.clean_lines(docs).first().clean_text.split("\n") == prose
