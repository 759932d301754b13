"""Live lookups, with a stand-in for the external service."""

from cinerank.operators import fetch


def test_http_fetch_builds_request_and_maps_failures(monkeypatch):
    import io
    import urllib.error

    seen = {}

    class Reply(io.BytesIO):
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def answer(req, timeout):
        seen["url"], seen["auth"] = req.full_url, req.get_header("Authorization")
        return Reply(b'{"results":[]}')

    monkeypatch.setattr(fetch.urllib.request, "urlopen", answer)
    f = fetch.http_fetch("https://search.example/movie", token="t0ken", params={"language": "es-ES"})
    assert f("Salt & Iron") == (200, '{"results":[]}')
    assert seen == {"url": "https://search.example/movie?query=Salt+%26+Iron&language=es-ES", "auth": "Bearer t0ken"}

    def refuse(req, timeout):
        raise urllib.error.URLError("no route")

    monkeypatch.setattr(fetch.urllib.request, "urlopen", refuse)
    assert f("x") == (0, None)
