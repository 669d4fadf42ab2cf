"""Validate, load and count votes from uploaded JSON files and message streams.

A vote has `cpf` (voter ID), `genero` (gender), `idade` (age) and `sigla` (party code). Loading replaces
the party code with `partido` (party name).
"""
