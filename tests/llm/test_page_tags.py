"""Tags with stray quotes and odd comments, read as browsers do. All pages are made up for the tests."""

import time

import pytest

from nearcopy.llm.main_text import Page


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p title=don't>First. It isn't open.</p><p>More</p>", ["First. It isn't open.", "More"]),
        ("<p>a</p><!--><p>b</p><!-- gone --><p>c</p>", ["a", "b", "c"]),
        ('<p class="a"">First words</p>', ["First words"]),
        ('<p title="open>text</p><p>more</p>', ["text", "more"]),
        ('<p title="x > y">text</p>', ["text"]),
        ("1 < 2 <b>and</b> 3 > 2", ["1 < 2 and 3 > 2"]),
        ("", []),
    ],
)
def test_no_text_is_lost_and_no_tag_is_kept(html, texts):
    assert [text for _, text in Page(html).runs] == texts


@pytest.mark.parametrize("piece", ["<a title='x ", '<a b="c ', "<a <", "<p x='>", "<!-- "])
def test_unclosed_tags_take_linear_time(piece):
    began = time.process_time()
    Page(piece * 50_000)
    assert time.process_time() - began < 5
