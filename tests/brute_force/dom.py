"""An element tree built with the standard library's HTML parser."""

from html.parser import HTMLParser


class Element:
    def __init__(self, tag, attributes=(), parent=None):
        self.tag = tag
        self.attributes = dict(reversed(attributes))
        self.parent = parent
        self.content = []

    def __getitem__(self, name):
        return self.attributes.get(name) or ""

    @property
    def children(self):
        return [child for child in self.content if isinstance(child, Element)]

    @property
    def text(self):
        return " ".join(self._words().split())

    def _words(self):
        if self.tag in ("br", "script"):
            return " " * (self.tag == "br")
        return "".join(
            child if isinstance(child, str) else child._words()
            for child in self.content
        )

    def all(self, *tags):
        for child in self.children:
            if not tags or child.tag in tags:
                yield child
            yield from child.all(*tags)

    def ancestors(self, tag):
        if self.parent:
            yield from [self.parent] * (self.parent.tag == tag)
            yield from self.parent.ancestors(tag)

    def marked(self, qa_id, *classes):
        return self["data-qaid"] == qa_id or any(
            class_name in self["class"] for class_name in classes
        )


class _DomBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.open = Element("")

    def handle_starttag(self, tag, attrs):
        self.open.content.append(element := Element(tag, attrs, self.open))
        if tag not in ("br", "img", "input", "meta"):
            self.open = element

    def handle_endtag(self, tag):
        closed_element = (
            self.open if self.open.tag == tag else next(self.open.ancestors(tag), None)
        )
        self.open = closed_element.parent if closed_element else self.open

    def handle_data(self, data):
        self.open.content.append(data)


def parse(html):
    builder = _DomBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root
