"""Resumable pipeline runs spanning multiple stages or periods."""
