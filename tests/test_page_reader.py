"""The page reader on small and on badly broken pages, all made up for the tests."""

import time

import pytest

from vacancyscope.functions.page_reader import read_fields, read_page

LOCATION = (("td", "Location:"), ("th", "Location:"))


def _location(page):
    return read_fields(page, [LOCATION], False)[2]


def _role(page):
    return read_fields(page, [], True)[-1]


@pytest.mark.parametrize("row, value", [
    ("<td>Location:</td><td>Leeds</td>", "Leeds"),
    ("<td>Location&#58;</td><td>Leeds</td>", "Leeds"),
    ("<th title='a>b'><b>Loc</b>ation:</th><td>Leeds</td>", "Leeds"),
    ("<td>Location: </td><td>Leeds</td>", None),
    ("<td>location:</td><td>Leeds</td>", None),
    ("<td>Location:</td><th>no</th><td>Leeds</td>", "Leeds"),
    ("<td>Location:</td><td>York<table><tr><td>inner</td></tr></table>shire</td>", "Yorkinnershire"),
    ("<td>Location:<td>Leeds", "Leeds"),
    ("<td>Location:</td><p>x<b>y<td>Leeds</td>", "Leeds"),
    ("<td>Location:</td></tr><tr><td>other row</td>", None),
    ("<td>Location:</td><td></td><td>too far</td>", None),
    ("<td>Location:</td><td></td></tr><tr><th>Location:</th><td>from th</td>", "from th"),
    ("<td>no</td><td>Location:</td><td>Leeds</td>", "Leeds"),
    ("<td>x<table><tr><td>Location:</td></tr></table></td><td>outside</td>", None)])
def test_detail_beside_its_label(row, value):
    assert _location(f"<table><tr>{row}</tr></table>") == value


@pytest.mark.parametrize("page, value", [
    ("<p><b>Type /</b> Role:</p><p>Clerical</p>", "Clerical"),
    ("<p>Type &#47; Role:</p><p>Clerical</p>", "Clerical"),
    ("<p>Type / Role:<p>Clerical", "Clerical"),
    ("<div><p>Type / Role:</p></div><p>not beside</p>", None),
    ("<p>Type / Role:</p><p></p><a>A link</a>", "A link"),
    ("<a>before</a><p>Type / Role:</p>", None),
    ("<b>Type / Role:</b><div class='j-form-input ie-11-width'><p><input type=text VALUE = 'A &amp; B'></p></div>", "A & B"),
    ("<b>Type / Role:</b><div class='ie-11-width'></div><input value=x>", None),
    ("<p>Type / Role:</p><div class=\"j-form-input ie-11-width\"></div><input value=x><a>\n</a>", "\n")])
def test_role_rules(page, value):
    assert _role(page) == value


def test_headings():
    title, organisation, _ = read_fields('<H1 title="a>b">Chef <i>de</i>\npartie</H1><h3 x=\'>\'>A&ampB<br>C</h3><h1>no</h1>', [], False)
    assert (title, organisation) == ("Chef de\npartie", "A&BC")
    assert read_fields("plain < text <3", [], True) == (None, None, None)
    assert read_fields("", [], True) == (None, None, None)
    assert read_fields("<h1>cut o", [], True)[0] == "cut o"
    assert read_fields("<h1>cut<h3 class='", [], True)[:2] == ("cut", None)
    assert read_page("a<!-- <b> --><script>'<h1>'</script><style>b</style>c<!-- open <i>").text == "ac"
    assert read_page("&#" + "9" * 5000 + "; &#xD800; &#128; &pound3").text == "� � € £3"


BROKEN = ["<p>", "<b>", "<td>", "<tr>", "<table>", "<!--", "<script>", "<a b", "<a b='", "<a b=\"><i c='>", "</p>", "<b></i>", "<", "&",
          "&#", "<td>Location:", "<p>Type / Role:", "<table><td>", "<i><td></i>", "<div class='"]


@pytest.mark.parametrize("piece", BROKEN)
def test_broken_pages_take_linear_time(piece):
    def seconds(size: int) -> float:
        page = piece * (size // len(piece))
        began = time.process_time()
        read_fields(page, [LOCATION], True)
        return time.process_time() - began
    assert seconds(400_000) < 10 * max(seconds(100_000), 0.02)
