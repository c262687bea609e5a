"""Which elements of a page its own style sheets hide on a screen.

Only the declarations of ``display`` and ``visibility`` are kept. As in a browser,
the most important, then the most specific, then the last matching one counts.
Rules for other media and for windows of another size do not apply.
"""

from __future__ import annotations

import re

#: The window that size conditions are tested with, in pixels.
WINDOW = {"width": 1280, "height": 800}
#: Other conditions that hold there.
DESKTOP = frozenset("color hover:hover orientation:landscape pointer:fine prefers-color-scheme:light prefers-reduced-motion:no-preference".split())
#: Nested rules that stand for more selectors, or selectors with more steps than a tree is deep, do not apply.
MAX_SELECTORS = 1000
MAX_STEPS = 200
PIXELS = {"px": 1, "em": 16, "rem": 16}
_TOKEN = re.compile(r""""(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*'|[{};]|[^{};"']+|["']""", re.S)
_SIZE = re.compile(r"(?:(min|max)-)?(width|height)\s*:\s*([\d.]+)(px|r?em)")
_RANGE = re.compile(r"(width|height)\s*([<>]=?)\s*([\d.]+)(px|r?em)")
_COMMA = re.compile(r",(?![^(\[]*[)\]])")
_PART = re.compile(
    r"""\s*(?P<step>[>+~]|\s)\s*|(?P<tag>\*|[a-z][\w-]*)|\.(?P<class>(?:[\w-]|\\.)+)|\#(?P<id>(?:[\w-]|\\.)+)
    |\[\s*(?P<name>[\w-]+)\s*(?:(?P<test>[~|^$*]?=)\s*(?P<value>"[^"]*"|'[^']*'|[^\]\s]+)\s*[is]?\s*)?\]
    |:not\((?P<not>[^()]*)\)|(?P<pseudo>::?[\w-]+(?:\([^()]*\))?)""",
    re.I | re.X,
)
#: States that no element is in before a reader does something, and parts that are no elements.
NEVER = frozenset(":active :focus :focus-within :focus-visible :hover :target :visited :after :before :first-line :first-letter".split())


def on_screen(media: str) -> bool:
    """Whether a media query list holds for a screen of the size ``WINDOW``."""

    def holds(query: str) -> bool:
        words = re.sub(r"\([^()]*\)", " ", query).split()
        fits = not {"print", "speech", "tty", "tv", "projection", "handheld", "braille", "embossed", "aural"} & set(words)
        for feature in re.findall(r"\(([^()]*)\)", query):
            if found := _SIZE.search(feature):
                bound, side, n, unit = found.groups()
                have, n = WINDOW[side], float(n) * PIXELS[unit]
                fits &= have >= n if bound == "min" else have <= n if bound == "max" else have == n
            elif found := _RANGE.fullmatch(feature.strip()):
                side, sign, n, unit = found.groups()
                have, n = WINDOW[side], float(n) * PIXELS[unit]
                fits &= {"<": have < n, "<=": have <= n, ">": have > n, ">=": have >= n}[sign]
            else:
                fits &= "".join(feature.split()) in DESKTOP
        return fits != (words[:1] == ["not"])

    return not media.strip() or any(holds(q) for q in re.split(r",|\bor\b", media.lower()))


def _applies(at_rule: str) -> bool:
    name, _, condition = at_rule[1:].replace("(", " (", 1).partition(" ")
    if name.lower() == "media":
        return on_screen(condition)
    return name.lower() == "layer" or name.lower() == "supports" and not condition.strip().lower().startswith("not")


def declared(declarations: str) -> dict[str, tuple[bool, str]]:
    """The values of display and visibility in a list of declarations, and whether they are important."""
    found: dict[str, tuple[bool, str]] = {}
    for declaration in declarations.lower().split(";"):
        name, _, value = declaration.partition(":")
        if (name := name.strip()) in ("display", "visibility"):
            value, important, _ = value.partition("!")
            if important or not found.get(name, (False,))[0]:
                found[name] = (bool(important), value.strip())
    return found


def _compounds(selector: str) -> list | None:
    """A selector's compounds, each with the step that leads to it; None if it is no known selector."""
    compounds, at = [(" ", [])], 0
    while at < len(selector):
        part = _PART.match(selector, at)
        if not part:
            return None
        at = part.end()
        if part["step"]:
            compounds.append((part["step"] if part["step"] in ">+~" else " ", []))
        else:
            compounds[-1][1].append(part)
    return compounds if len(compounds) <= MAX_STEPS and all(parts for _, parts in compounds) else None


def _name(written: str) -> str:
    return written.replace("\\", "")


class Styles:
    """The rules of a page's style sheets that say whether something is shown."""

    def __init__(self) -> None:
        self.rules: dict[str, list] = {}  # by a class, id or tag that the element must have
        self.count = 0
        self.known: dict[tuple, bool] = {}

    def add_sheet(self, css: str) -> None:
        text = ""
        open_: list[tuple[list[str], bool, list[str]]] = [([], True, [])]
        for token in _TOKEN.findall(re.sub(r"/\*.*?(?:\*/|$)|<!--|-->", " ", css, flags=re.S) + "}" * css.count("{")):
            outer, applies, declarations = open_[-1]
            if token == "{":
                head = text.strip()
                if head.startswith("@"):
                    open_.append((outer, applies and _applies(head), []))
                else:
                    inner = [s.strip() for s in _COMMA.split(head)]
                    if outer:
                        if len(outer) * len(inner) > MAX_SELECTORS or len(open_) > MAX_STEPS:
                            inner = outer = []
                        inner = [s.replace("&", o) if "&" in s else f"{o} {s}" for o in outer for s in inner]
                    open_.append((inner, applies, []))
            elif token in ";}":
                declarations.append(text)
                if token == "}" and len(open_) > 1:
                    open_.pop()
                    if applies and (values := declared(";".join(declarations))):
                        for selector in outer:
                            self._add_rule(selector, values)
            else:
                text += token
                continue
            text = ""

    def _add_rule(self, selector: str, values: dict) -> None:
        compounds = _compounds(selector)
        if not compounds:
            return
        parts = [p for _, compound in compounds for p in compound]
        weight = (
            sum(bool(p["id"]) for p in parts),
            sum(bool(p["class"] or p["name"] or p["not"] or p["pseudo"]) for p in parts),
            sum(bool(p["tag"]) and p["tag"] != "*" for p in parts),
        )
        last = compounds[-1][1]
        keys = ["#" + _name(p["id"]) for p in last if p["id"]] + ["." + _name(p["class"]) for p in last if p["class"]]
        keys += [p["tag"].lower() for p in last if p["tag"]]
        self.count += 1
        self.rules.setdefault(keys[0] if keys else "*", []).append((weight, self.count, compounds, values))

    def _fits(self, element, part: re.Match, unsure: bool) -> bool:
        has = element.attributes
        if part["tag"]:
            return part["tag"] == "*" or part["tag"].lower() == element.tag
        if part["class"]:
            return _name(part["class"]) in (has.get("class") or "").split()
        if part["id"]:
            return _name(part["id"]) == has.get("id")
        if part["name"]:
            name, test = part["name"].lower(), part["test"]
            if name not in has or not test:
                return name in has
            value, wanted = has[name] or "", part["value"].strip("\"'")
            return {
                "=": value == wanted, "~=": wanted in value.split(), "|=": value == wanted or value.startswith(wanted + "-"),
                "^=": bool(wanted) and value.startswith(wanted), "$=": bool(wanted) and value.endswith(wanted),
                "*=": bool(wanted) and wanted in value,
            }[test]
        if part["not"]:
            for selector in part["not"].split(","):
                inner = _compounds(selector.strip())
                if not inner or len(inner) > 1:
                    return unsure
                if all(self._fits(element, p, not unsure) for p in inner[0][1]):
                    return False
            return True
        pseudo = part["pseudo"].lower()
        if pseudo.startswith("::") or pseudo in NEVER:
            return False
        if pseudo == ":checked":
            return "checked" in has or "selected" in has
        if pseudo == ":root":
            return element.tag == "html"
        if pseudo == ":first-child":
            return element.before is None
        if pseudo == ":last-child":
            return next((c for c in reversed(element.parent.children) if not isinstance(c, str)), None) is element
        return unsure

    def _matches(self, element, rule: int, compounds: list, k: int, unsure: bool) -> bool:
        """Whether the first ``k`` compounds lead to ``element``. ``unsure`` is the answer for what is not known."""
        key = (element, rule, k, unsure)
        if key not in self.known:
            step, parts = compounds[k - 1]
            found = all(self._fits(element, p, unsure) for p in parts)
            if found and k > 1:
                near, once = ("before", step == "+") if step in "+~" else ("parent", step == ">")
                other, found = getattr(element, near), False
                while other is not None and not found:
                    found = self._matches(other, rule, compounds, k - 1, unsure)
                    other = None if once else getattr(other, near)
            self.known[key] = found
        return self.known[key]

    def hides(self, element, shown: bool = True) -> bool:
        """Whether ``element`` is hidden, given whether a browser shows it without any style."""
        has = element.attributes
        best = {"display": ((), "" if shown else "none"), "visibility": ((), "")}
        for name, (important, value) in declared(has.get("style") or "").items():
            best[name] = ((important, 1), value)
        if self.rules:
            keys = ["*", element.tag, "#" + (has.get("id") or ""), *{"." + c for c in (has.get("class") or "").split()}]
            for weight, count, compounds, values in (r for key in keys for r in self.rules.get(key, ())):
                for name, (important, value) in values.items():
                    rank = (important, 0, weight, count)
                    # where a selector is only partly known, text rather stays
                    if rank > best[name][0] and self._matches(element, count, compounds, len(compounds), value not in ("none", "hidden", "collapse")):
                        best[name] = (rank, value)
        return best["display"][1] == "none" or best["visibility"][1] in ("hidden", "collapse")
