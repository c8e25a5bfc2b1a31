"""Multi-stage jobs: conversion, publishing and lake refresh."""
