# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""Public suffixes of more than one label, from the registry part of the list at publicsuffix.org.

``*`` stands for any label, and ``!`` marks a name that such a rule does not cover.
"""

RULES = """
com.ac edu.ac gov.ac mil.ac net.ac org.ac nom.ad ac.ae co.ae gov.ae mil.ae net.ae org.ae sch.ae
accident-investigation.aero accident-prevention.aero aerobatic.aero aeroclub.aero aerodrome.aero agents.aero
air-surveillance.aero air-traffic-control.aero aircraft.aero airline.aero airport.aero airtraffic.aero ambulance.aero
amusement.aero association.aero author.aero ballooning.aero broker.aero caa.aero cargo.aero catering.aero
certification.aero championship.aero charter.aero civilaviation.aero club.aero conference.aero consultant.aero
consulting.aero control.aero council.aero crew.aero design.aero dgca.aero educator.aero emergency.aero engine.aero
engineer.aero entertainment.aero equipment.aero exchange.aero express.aero federation.aero flight.aero fuel.aero
gliding.aero government.aero groundhandling.aero group.aero hanggliding.aero homebuilt.aero insurance.aero
journal.aero journalist.aero leasing.aero logistics.aero magazine.aero maintenance.aero media.aero microlight.aero
modelling.aero navigation.aero parachuting.aero paragliding.aero passenger-association.aero pilot.aero press.aero
production.aero recreation.aero repbody.aero res.aero research.aero rotorcraft.aero safety.aero scientist.aero
services.aero show.aero skydiving.aero software.aero student.aero trader.aero trading.aero trainer.aero union.aero
workinggroup.aero works.aero com.af edu.af gov.af net.af org.af co.ag com.ag net.ag nom.ag org.ag com.ai net.ai off.ai
org.ai com.al edu.al gov.al mil.al net.al org.al co.am com.am commune.am net.am org.am co.ao ed.ao gv.ao it.ao og.ao
pb.ao bet.ar com.ar coop.ar edu.ar gob.ar gov.ar int.ar mil.ar musica.ar mutual.ar net.ar org.ar senasa.ar tur.ar
e164.arpa in-addr.arpa ip6.arpa iris.arpa uri.arpa urn.arpa gov.as ac.at sth.ac.at co.at gv.at or.at act.au asn.au
com.au conf.au edu.au act.edu.au catholic.edu.au nsw.edu.au schools.nsw.edu.au nt.edu.au qld.edu.au sa.edu.au
tas.edu.au vic.edu.au wa.edu.au gov.au qld.gov.au sa.gov.au tas.gov.au vic.gov.au wa.gov.au id.au info.au net.au
nsw.au nt.au org.au oz.au qld.au sa.au tas.au vic.au wa.au com.aw biz.az com.az edu.az gov.az info.az int.az mil.az
name.az net.az org.az pp.az pro.az com.ba edu.ba gov.ba mil.ba net.ba org.ba biz.bb co.bb com.bb edu.bb gov.bb info.bb
net.bb org.bb store.bb tv.bb *.bd ac.be gov.bf 0.bg 1.bg 2.bg 3.bg 4.bg 5.bg 6.bg 7.bg 8.bg 9.bg a.bg b.bg c.bg d.bg
e.bg f.bg g.bg h.bg i.bg j.bg k.bg l.bg m.bg n.bg o.bg p.bg q.bg r.bg s.bg t.bg u.bg v.bg w.bg x.bg y.bg z.bg com.bh
edu.bh gov.bh net.bh org.bh co.bi com.bi edu.bi or.bi org.bi africa.bj agro.bj architectes.bj assur.bj avocats.bj
co.bj com.bj eco.bj econo.bj edu.bj info.bj loisirs.bj money.bj net.bj org.bj ote.bj restaurant.bj resto.bj tourism.bj
univ.bj com.bm edu.bm gov.bm net.bm org.bm com.bn edu.bn gov.bn net.bn org.bn academia.bo agro.bo arte.bo blog.bo
bolivia.bo ciencia.bo com.bo cooperativa.bo democracia.bo deporte.bo ecologia.bo economia.bo edu.bo empresa.bo gob.bo
indigena.bo industria.bo info.bo int.bo medicina.bo mil.bo movimiento.bo musica.bo natural.bo net.bo nombre.bo
noticias.bo org.bo patria.bo plurinacional.bo politica.bo profesional.bo pueblo.bo revista.bo salud.bo tecnologia.bo
tksat.bo transporte.bo tv.bo web.bo wiki.bo 9guacu.br abc.br adm.br adv.br agr.br aju.br am.br anani.br aparecida.br
app.br arq.br art.br ato.br b.br barueri.br belem.br bhz.br bib.br bio.br blog.br bmd.br boavista.br bsb.br
campinagrande.br campinas.br caxias.br cim.br cng.br cnt.br com.br contagem.br coop.br coz.br cri.br cuiaba.br
curitiba.br def.br des.br det.br dev.br ecn.br eco.br edu.br emp.br enf.br eng.br esp.br etc.br eti.br far.br feira.br
flog.br floripa.br fm.br fnd.br fortal.br fot.br foz.br fst.br g12.br geo.br ggf.br goiania.br gov.br ac.gov.br
al.gov.br am.gov.br ap.gov.br ba.gov.br ce.gov.br df.gov.br es.gov.br go.gov.br ma.gov.br mg.gov.br ms.gov.br
mt.gov.br pa.gov.br pb.gov.br pe.gov.br pi.gov.br pr.gov.br rj.gov.br rn.gov.br ro.gov.br rr.gov.br rs.gov.br
sc.gov.br se.gov.br sp.gov.br to.gov.br gru.br imb.br ind.br inf.br jab.br jampa.br jdf.br joinville.br jor.br jus.br
leg.br lel.br log.br londrina.br macapa.br maceio.br manaus.br maringa.br mat.br med.br mil.br morena.br mp.br mus.br
natal.br net.br niteroi.br *.nom.br not.br ntr.br odo.br ong.br org.br osasco.br palmas.br poa.br ppg.br pro.br psc.br
psi.br pvh.br qsl.br radio.br rec.br recife.br rep.br ribeirao.br rio.br riobranco.br riopreto.br salvador.br sampa.br
santamaria.br santoandre.br saobernardo.br saogonca.br seg.br sjc.br slg.br slz.br sorocaba.br srv.br taxi.br tc.br
tec.br teo.br the.br tmp.br trd.br tur.br tv.br udi.br vet.br vix.br vlog.br wiki.br zlg.br com.bs edu.bs gov.bs
net.bs org.bs com.bt edu.bt gov.bt net.bt org.bt co.bw org.bw com.by gov.by mil.by of.by com.bz edu.bz gov.bz net.bz
org.bz ab.ca bc.ca gc.ca mb.ca nb.ca nf.ca nl.ca ns.ca nt.ca nu.ca on.ca pe.ca qc.ca sk.ca yk.ca gov.cd ac.ci asso.ci
aéroport.ci co.ci com.ci ed.ci edu.ci go.ci gouv.ci int.ci md.ci net.ci or.ci org.ci presse.ci !www.ck *.ck co.cl
gob.cl gov.cl mil.cl co.cm com.cm gov.cm net.cm ac.cn ah.cn bj.cn com.cn cq.cn edu.cn fj.cn gd.cn gov.cn gs.cn gx.cn
gz.cn ha.cn hb.cn he.cn hi.cn hk.cn hl.cn hn.cn jl.cn js.cn jx.cn ln.cn mil.cn mo.cn net.cn nm.cn nx.cn org.cn qh.cn
sc.cn sd.cn sh.cn sn.cn sx.cn tj.cn tw.cn xj.cn xz.cn yn.cn zj.cn 公司.cn 網絡.cn 网络.cn arts.co com.co edu.co firm.co
gov.co info.co int.co mil.co net.co nom.co org.co rec.co web.co ac.cr co.cr ed.cr fi.cr go.cr or.cr sa.cr com.cu
edu.cu gov.cu inf.cu net.cu org.cu com.cv edu.cv int.cv nome.cv org.cv com.cw edu.cw net.cw org.cw gov.cx ac.cy biz.cy
com.cy ekloges.cy gov.cy ltd.cy mil.cy net.cy org.cy press.cy pro.cy tm.cy com.dm edu.dm gov.dm net.dm org.dm art.do
com.do edu.do gob.do gov.do mil.do net.do org.do sld.do web.do art.dz asso.dz com.dz edu.dz gov.dz net.dz org.dz
pol.dz soc.dz tm.dz com.ec edu.ec fin.ec gob.ec gov.ec info.ec k12.ec med.ec mil.ec net.ec org.ec pro.ec aip.ee com.ee
edu.ee fie.ee gov.ee lib.ee med.ee org.ee pri.ee riik.ee com.eg edu.eg eun.eg gov.eg mil.eg name.eg net.eg org.eg
sci.eg *.er com.es edu.es gob.es nom.es org.es biz.et com.et edu.et gov.et info.et name.et net.et org.et aland.fi
ac.fj biz.fj com.fj gov.fj info.fj mil.fj name.fj net.fj org.fj pro.fj *.fk com.fm edu.fm net.fm org.fm aeroport.fr
asso.fr avocat.fr avoues.fr cci.fr chambagri.fr chirurgiens-dentistes.fr com.fr experts-comptables.fr
geometre-expert.fr gouv.fr greta.fr huissier-justice.fr medecin.fr nom.fr notaires.fr pharmacien.fr port.fr prd.fr
tm.fr veterinaire.fr edu.gd gov.gd com.ge edu.ge gov.ge mil.ge net.ge org.ge pvt.ge co.gg net.gg org.gg com.gh edu.gh
gov.gh mil.gh org.gh com.gi edu.gi gov.gi ltd.gi mod.gi org.gi co.gl com.gl edu.gl net.gl org.gl ac.gn com.gn edu.gn
gov.gn net.gn org.gn asso.gp com.gp edu.gp mobi.gp net.gp org.gp com.gr edu.gr gov.gr net.gr org.gr com.gt edu.gt
gob.gt ind.gt mil.gt net.gt org.gt com.gu edu.gu gov.gu guam.gu info.gu net.gu org.gu web.gu co.gy com.gy edu.gy
gov.gy net.gy org.gy com.hk edu.hk gov.hk idv.hk net.hk org.hk 个人.hk 個人.hk 公司.hk 政府.hk 敎育.hk 教育.hk 箇人.hk 組織.hk 組织.hk
網絡.hk 網络.hk 组織.hk 组织.hk 网絡.hk 网络.hk com.hn edu.hn gob.hn mil.hn net.hn org.hn com.hr from.hr iz.hr name.hr adult.ht
art.ht asso.ht com.ht coop.ht edu.ht firm.ht gouv.ht info.ht med.ht net.ht org.ht perso.ht pol.ht pro.ht rel.ht
shop.ht 2000.hu agrar.hu bolt.hu casino.hu city.hu co.hu erotica.hu erotika.hu film.hu forum.hu games.hu hotel.hu
info.hu ingatlan.hu jogasz.hu konyvelo.hu lakas.hu media.hu news.hu org.hu priv.hu reklam.hu sex.hu shop.hu sport.hu
suli.hu szex.hu tm.hu tozsde.hu utazas.hu video.hu ac.id biz.id co.id desa.id go.id mil.id my.id net.id or.id
ponpes.id sch.id web.id gov.ie ac.il co.il gov.il idf.il k12.il muni.il net.il org.il ac.im co.im ltd.co.im plc.co.im
com.im net.im org.im tt.im tv.im 5g.in 6g.in ac.in ai.in am.in bihar.in biz.in business.in ca.in cn.in co.in com.in
coop.in cs.in delhi.in dr.in edu.in er.in firm.in gen.in gov.in gujarat.in ind.in info.in int.in internet.in io.in
me.in mil.in net.in nic.in org.in pg.in post.in pro.in res.in travel.in tv.in uk.in up.in us.in eu.int com.io com.iq
edu.iq gov.iq mil.iq net.iq org.iq ac.ir co.ir gov.ir id.ir net.ir org.ir sch.ir ايران.ir ایران.ir com.is edu.is
gov.is int.is net.is org.is abr.it abruzzo.it ag.it agrigento.it al.it alessandria.it alto-adige.it altoadige.it an.it
ancona.it andria-barletta-trani.it andria-trani-barletta.it andriabarlettatrani.it andriatranibarletta.it ao.it
aosta.it aosta-valley.it aostavalley.it aoste.it ap.it aq.it aquila.it ar.it arezzo.it ascoli-piceno.it
ascolipiceno.it asti.it at.it av.it avellino.it ba.it balsan.it balsan-sudtirol.it balsan-suedtirol.it
balsan-südtirol.it bari.it barletta-trani-andria.it barlettatraniandria.it bas.it basilicata.it belluno.it
benevento.it bergamo.it bg.it bi.it biella.it bl.it bn.it bo.it bologna.it bolzano.it bolzano-altoadige.it bozen.it
bozen-sudtirol.it bozen-suedtirol.it bozen-südtirol.it br.it brescia.it brindisi.it bs.it bt.it bulsan.it
bulsan-sudtirol.it bulsan-suedtirol.it bulsan-südtirol.it bz.it ca.it cagliari.it cal.it calabria.it caltanissetta.it
cam.it campania.it campidano-medio.it campidanomedio.it campobasso.it carbonia-iglesias.it carboniaiglesias.it
carrara-massa.it carraramassa.it caserta.it catania.it catanzaro.it cb.it ce.it cesena-forli.it cesena-forlì.it
cesenaforli.it cesenaforlì.it ch.it chieti.it ci.it cl.it cn.it co.it como.it cosenza.it cr.it cremona.it crotone.it
cs.it ct.it cuneo.it cz.it dell-ogliastra.it dellogliastra.it edu.it emilia-romagna.it emiliaromagna.it emr.it en.it
enna.it fc.it fe.it fermo.it ferrara.it fg.it fi.it firenze.it florence.it fm.it foggia.it forli-cesena.it
forlicesena.it forlì-cesena.it forlìcesena.it fr.it friuli-v-giulia.it friuli-ve-giulia.it friuli-vegiulia.it
friuli-venezia-giulia.it friuli-veneziagiulia.it friuli-vgiulia.it friuliv-giulia.it friulive-giulia.it
friulivegiulia.it friulivenezia-giulia.it friuliveneziagiulia.it friulivgiulia.it frosinone.it fvg.it ge.it genoa.it
genova.it go.it gorizia.it gov.it gr.it grosseto.it iglesias-carbonia.it iglesiascarbonia.it im.it imperia.it is.it
isernia.it kr.it la-spezia.it laquila.it laspezia.it latina.it laz.it lazio.it lc.it le.it lecce.it lecco.it li.it
lig.it liguria.it livorno.it lo.it lodi.it lom.it lombardia.it lombardy.it lt.it lu.it lucania.it lucca.it macerata.it
mantova.it mar.it marche.it massa-carrara.it massacarrara.it matera.it mb.it mc.it me.it medio-campidano.it
mediocampidano.it messina.it mi.it milan.it milano.it mn.it mo.it modena.it mol.it molise.it monza.it monza-brianza.it
monza-e-della-brianza.it monzabrianza.it monzaebrianza.it monzaedellabrianza.it ms.it mt.it na.it naples.it napoli.it
no.it novara.it nu.it nuoro.it og.it ogliastra.it olbia-tempio.it olbiatempio.it or.it oristano.it ot.it pa.it
padova.it padua.it palermo.it parma.it pavia.it pc.it pd.it pe.it perugia.it pesaro-urbino.it pesarourbino.it
pescara.it pg.it pi.it piacenza.it piedmont.it piemonte.it pisa.it pistoia.it pmn.it pn.it po.it pordenone.it
potenza.it pr.it prato.it pt.it pu.it pug.it puglia.it pv.it pz.it ra.it ragusa.it ravenna.it rc.it re.it
reggio-calabria.it reggio-emilia.it reggiocalabria.it reggioemilia.it rg.it ri.it rieti.it rimini.it rm.it rn.it ro.it
roma.it rome.it rovigo.it sa.it salerno.it sar.it sardegna.it sardinia.it sassari.it savona.it si.it sic.it sicilia.it
sicily.it siena.it siracusa.it so.it sondrio.it sp.it sr.it ss.it suedtirol.it sv.it südtirol.it ta.it taa.it
taranto.it te.it tempio-olbia.it tempioolbia.it teramo.it terni.it tn.it to.it torino.it tos.it toscana.it tp.it tr.it
trani-andria-barletta.it trani-barletta-andria.it traniandriabarletta.it tranibarlettaandria.it trapani.it
trentin-sud-tirol.it trentin-sudtirol.it trentin-sued-tirol.it trentin-suedtirol.it trentin-süd-tirol.it
trentin-südtirol.it trentino.it trentino-a-adige.it trentino-aadige.it trentino-alto-adige.it trentino-altoadige.it
trentino-s-tirol.it trentino-stirol.it trentino-sud-tirol.it trentino-sudtirol.it trentino-sued-tirol.it
trentino-suedtirol.it trentino-süd-tirol.it trentino-südtirol.it trentinoa-adige.it trentinoaadige.it
trentinoalto-adige.it trentinoaltoadige.it trentinos-tirol.it trentinostirol.it trentinosud-tirol.it
trentinosudtirol.it trentinosued-tirol.it trentinosuedtirol.it trentinosüd-tirol.it trentinosüdtirol.it
trentinsud-tirol.it trentinsudtirol.it trentinsued-tirol.it trentinsuedtirol.it trentinsüd-tirol.it trentinsüdtirol.it
trento.it treviso.it trieste.it ts.it turin.it tuscany.it tv.it ud.it udine.it umb.it umbria.it urbino-pesaro.it
urbinopesaro.it va.it val-d-aosta.it val-daosta.it vald-aosta.it valdaosta.it valle-aosta.it valle-d-aosta.it
valle-daosta.it valleaosta.it valled-aosta.it valledaosta.it vallee-aoste.it vallee-d-aoste.it valleeaoste.it
valleedaoste.it vallée-aoste.it vallée-d-aoste.it valléeaoste.it valléedaoste.it vao.it varese.it vb.it vc.it vda.it
ve.it ven.it veneto.it venezia.it venice.it verbania.it vercelli.it verona.it vi.it vibo-valentia.it vibovalentia.it
vicenza.it viterbo.it vr.it vs.it vt.it vv.it co.je net.je org.je *.jm com.jo edu.jo gov.jo mil.jo name.jo net.jo
org.jo sch.jo ac.jp ad.jp aichi.jp aisai.aichi.jp ama.aichi.jp anjo.aichi.jp asuke.aichi.jp chiryu.aichi.jp
chita.aichi.jp fuso.aichi.jp gamagori.aichi.jp handa.aichi.jp hazu.aichi.jp hekinan.aichi.jp higashiura.aichi.jp
ichinomiya.aichi.jp inazawa.aichi.jp inuyama.aichi.jp isshiki.aichi.jp iwakura.aichi.jp kanie.aichi.jp kariya.aichi.jp
kasugai.aichi.jp kira.aichi.jp kiyosu.aichi.jp komaki.aichi.jp konan.aichi.jp kota.aichi.jp mihama.aichi.jp
miyoshi.aichi.jp nishio.aichi.jp nisshin.aichi.jp obu.aichi.jp oguchi.aichi.jp oharu.aichi.jp okazaki.aichi.jp
owariasahi.aichi.jp seto.aichi.jp shikatsu.aichi.jp shinshiro.aichi.jp shitara.aichi.jp tahara.aichi.jp
takahama.aichi.jp tobishima.aichi.jp toei.aichi.jp togo.aichi.jp tokai.aichi.jp tokoname.aichi.jp toyoake.aichi.jp
toyohashi.aichi.jp toyokawa.aichi.jp toyone.aichi.jp toyota.aichi.jp tsushima.aichi.jp yatomi.aichi.jp akita.jp
akita.akita.jp daisen.akita.jp fujisato.akita.jp gojome.akita.jp hachirogata.akita.jp happou.akita.jp
higashinaruse.akita.jp honjo.akita.jp honjyo.akita.jp ikawa.akita.jp kamikoani.akita.jp kamioka.akita.jp
katagami.akita.jp kazuno.akita.jp kitaakita.akita.jp kosaka.akita.jp kyowa.akita.jp misato.akita.jp mitane.akita.jp
moriyoshi.akita.jp nikaho.akita.jp noshiro.akita.jp odate.akita.jp oga.akita.jp ogata.akita.jp semboku.akita.jp
yokote.akita.jp yurihonjo.akita.jp aomori.jp aomori.aomori.jp gonohe.aomori.jp hachinohe.aomori.jp hashikami.aomori.jp
hiranai.aomori.jp hirosaki.aomori.jp itayanagi.aomori.jp kuroishi.aomori.jp misawa.aomori.jp mutsu.aomori.jp
nakadomari.aomori.jp noheji.aomori.jp oirase.aomori.jp owani.aomori.jp rokunohe.aomori.jp sannohe.aomori.jp
shichinohe.aomori.jp shingo.aomori.jp takko.aomori.jp towada.aomori.jp tsugaru.aomori.jp tsuruta.aomori.jp chiba.jp
abiko.chiba.jp asahi.chiba.jp chonan.chiba.jp chosei.chiba.jp choshi.chiba.jp chuo.chiba.jp funabashi.chiba.jp
futtsu.chiba.jp hanamigawa.chiba.jp ichihara.chiba.jp ichikawa.chiba.jp ichinomiya.chiba.jp inzai.chiba.jp
isumi.chiba.jp kamagaya.chiba.jp kamogawa.chiba.jp kashiwa.chiba.jp katori.chiba.jp katsuura.chiba.jp kimitsu.chiba.jp
kisarazu.chiba.jp kozaki.chiba.jp kujukuri.chiba.jp kyonan.chiba.jp matsudo.chiba.jp midori.chiba.jp mihama.chiba.jp
minamiboso.chiba.jp mobara.chiba.jp mutsuzawa.chiba.jp nagara.chiba.jp nagareyama.chiba.jp narashino.chiba.jp
narita.chiba.jp noda.chiba.jp oamishirasato.chiba.jp omigawa.chiba.jp onjuku.chiba.jp otaki.chiba.jp sakae.chiba.jp
sakura.chiba.jp shimofusa.chiba.jp shirako.chiba.jp shiroi.chiba.jp shisui.chiba.jp sodegaura.chiba.jp sosa.chiba.jp
tako.chiba.jp tateyama.chiba.jp togane.chiba.jp tohnosho.chiba.jp tomisato.chiba.jp urayasu.chiba.jp
yachimata.chiba.jp yachiyo.chiba.jp yokaichiba.chiba.jp yokoshibahikari.chiba.jp yotsukaido.chiba.jp co.jp ed.jp
ehime.jp ainan.ehime.jp honai.ehime.jp ikata.ehime.jp imabari.ehime.jp iyo.ehime.jp kamijima.ehime.jp kihoku.ehime.jp
kumakogen.ehime.jp masaki.ehime.jp matsuno.ehime.jp matsuyama.ehime.jp namikata.ehime.jp niihama.ehime.jp ozu.ehime.jp
saijo.ehime.jp seiyo.ehime.jp shikokuchuo.ehime.jp tobe.ehime.jp toon.ehime.jp uchiko.ehime.jp uwajima.ehime.jp
yawatahama.ehime.jp fukui.jp echizen.fukui.jp eiheiji.fukui.jp fukui.fukui.jp ikeda.fukui.jp katsuyama.fukui.jp
mihama.fukui.jp minamiechizen.fukui.jp obama.fukui.jp ohi.fukui.jp ono.fukui.jp sabae.fukui.jp sakai.fukui.jp
takahama.fukui.jp tsuruga.fukui.jp wakasa.fukui.jp fukuoka.jp ashiya.fukuoka.jp buzen.fukuoka.jp chikugo.fukuoka.jp
chikuho.fukuoka.jp chikujo.fukuoka.jp chikushino.fukuoka.jp chikuzen.fukuoka.jp chuo.fukuoka.jp dazaifu.fukuoka.jp
fukuchi.fukuoka.jp hakata.fukuoka.jp higashi.fukuoka.jp hirokawa.fukuoka.jp hisayama.fukuoka.jp iizuka.fukuoka.jp
inatsuki.fukuoka.jp kaho.fukuoka.jp kasuga.fukuoka.jp kasuya.fukuoka.jp kawara.fukuoka.jp keisen.fukuoka.jp
koga.fukuoka.jp kurate.fukuoka.jp kurogi.fukuoka.jp kurume.fukuoka.jp minami.fukuoka.jp miyako.fukuoka.jp
miyama.fukuoka.jp miyawaka.fukuoka.jp mizumaki.fukuoka.jp munakata.fukuoka.jp nakagawa.fukuoka.jp nakama.fukuoka.jp
nishi.fukuoka.jp nogata.fukuoka.jp ogori.fukuoka.jp okagaki.fukuoka.jp okawa.fukuoka.jp oki.fukuoka.jp
omuta.fukuoka.jp onga.fukuoka.jp onojo.fukuoka.jp oto.fukuoka.jp saigawa.fukuoka.jp sasaguri.fukuoka.jp
shingu.fukuoka.jp shinyoshitomi.fukuoka.jp shonai.fukuoka.jp soeda.fukuoka.jp sue.fukuoka.jp tachiarai.fukuoka.jp
tagawa.fukuoka.jp takata.fukuoka.jp toho.fukuoka.jp toyotsu.fukuoka.jp tsuiki.fukuoka.jp ukiha.fukuoka.jp
umi.fukuoka.jp usui.fukuoka.jp yamada.fukuoka.jp yame.fukuoka.jp yanagawa.fukuoka.jp yukuhashi.fukuoka.jp fukushima.jp
aizubange.fukushima.jp aizumisato.fukushima.jp aizuwakamatsu.fukushima.jp asakawa.fukushima.jp bandai.fukushima.jp
date.fukushima.jp fukushima.fukushima.jp furudono.fukushima.jp futaba.fukushima.jp hanawa.fukushima.jp
higashi.fukushima.jp hirata.fukushima.jp hirono.fukushima.jp iitate.fukushima.jp inawashiro.fukushima.jp
ishikawa.fukushima.jp iwaki.fukushima.jp izumizaki.fukushima.jp kagamiishi.fukushima.jp kaneyama.fukushima.jp
kawamata.fukushima.jp kitakata.fukushima.jp kitashiobara.fukushima.jp koori.fukushima.jp koriyama.fukushima.jp
kunimi.fukushima.jp miharu.fukushima.jp mishima.fukushima.jp namie.fukushima.jp nango.fukushima.jp
nishiaizu.fukushima.jp nishigo.fukushima.jp okuma.fukushima.jp omotego.fukushima.jp ono.fukushima.jp
otama.fukushima.jp samegawa.fukushima.jp shimogo.fukushima.jp shirakawa.fukushima.jp showa.fukushima.jp
soma.fukushima.jp sukagawa.fukushima.jp taishin.fukushima.jp tamakawa.fukushima.jp tanagura.fukushima.jp
tenei.fukushima.jp yabuki.fukushima.jp yamato.fukushima.jp yamatsuri.fukushima.jp yanaizu.fukushima.jp
yugawa.fukushima.jp gifu.jp anpachi.gifu.jp ena.gifu.jp gifu.gifu.jp ginan.gifu.jp godo.gifu.jp gujo.gifu.jp
hashima.gifu.jp hichiso.gifu.jp hida.gifu.jp higashishirakawa.gifu.jp ibigawa.gifu.jp ikeda.gifu.jp
kakamigahara.gifu.jp kani.gifu.jp kasahara.gifu.jp kasamatsu.gifu.jp kawaue.gifu.jp kitagata.gifu.jp mino.gifu.jp
minokamo.gifu.jp mitake.gifu.jp mizunami.gifu.jp motosu.gifu.jp nakatsugawa.gifu.jp ogaki.gifu.jp sakahogi.gifu.jp
seki.gifu.jp sekigahara.gifu.jp shirakawa.gifu.jp tajimi.gifu.jp takayama.gifu.jp tarui.gifu.jp toki.gifu.jp
tomika.gifu.jp wanouchi.gifu.jp yamagata.gifu.jp yaotsu.gifu.jp yoro.gifu.jp go.jp gr.jp gunma.jp annaka.gunma.jp
chiyoda.gunma.jp fujioka.gunma.jp higashiagatsuma.gunma.jp isesaki.gunma.jp itakura.gunma.jp kanna.gunma.jp
kanra.gunma.jp katashina.gunma.jp kawaba.gunma.jp kiryu.gunma.jp kusatsu.gunma.jp maebashi.gunma.jp meiwa.gunma.jp
midori.gunma.jp minakami.gunma.jp naganohara.gunma.jp nakanojo.gunma.jp nanmoku.gunma.jp numata.gunma.jp
oizumi.gunma.jp ora.gunma.jp ota.gunma.jp shibukawa.gunma.jp shimonita.gunma.jp shinto.gunma.jp showa.gunma.jp
takasaki.gunma.jp takayama.gunma.jp tamamura.gunma.jp tatebayashi.gunma.jp tomioka.gunma.jp tsukiyono.gunma.jp
tsumagoi.gunma.jp ueno.gunma.jp yoshioka.gunma.jp hiroshima.jp asaminami.hiroshima.jp daiwa.hiroshima.jp
etajima.hiroshima.jp fuchu.hiroshima.jp fukuyama.hiroshima.jp hatsukaichi.hiroshima.jp higashihiroshima.hiroshima.jp
hongo.hiroshima.jp jinsekikogen.hiroshima.jp kaita.hiroshima.jp kui.hiroshima.jp kumano.hiroshima.jp kure.hiroshima.jp
mihara.hiroshima.jp miyoshi.hiroshima.jp naka.hiroshima.jp onomichi.hiroshima.jp osakikamijima.hiroshima.jp
otake.hiroshima.jp saka.hiroshima.jp sera.hiroshima.jp seranishi.hiroshima.jp shinichi.hiroshima.jp
shobara.hiroshima.jp takehara.hiroshima.jp hokkaido.jp abashiri.hokkaido.jp abira.hokkaido.jp aibetsu.hokkaido.jp
akabira.hokkaido.jp akkeshi.hokkaido.jp asahikawa.hokkaido.jp ashibetsu.hokkaido.jp ashoro.hokkaido.jp
assabu.hokkaido.jp atsuma.hokkaido.jp bibai.hokkaido.jp biei.hokkaido.jp bifuka.hokkaido.jp bihoro.hokkaido.jp
biratori.hokkaido.jp chippubetsu.hokkaido.jp chitose.hokkaido.jp date.hokkaido.jp ebetsu.hokkaido.jp
embetsu.hokkaido.jp eniwa.hokkaido.jp erimo.hokkaido.jp esan.hokkaido.jp esashi.hokkaido.jp fukagawa.hokkaido.jp
fukushima.hokkaido.jp furano.hokkaido.jp furubira.hokkaido.jp haboro.hokkaido.jp hakodate.hokkaido.jp
hamatonbetsu.hokkaido.jp hidaka.hokkaido.jp higashikagura.hokkaido.jp higashikawa.hokkaido.jp hiroo.hokkaido.jp
hokuryu.hokkaido.jp hokuto.hokkaido.jp honbetsu.hokkaido.jp horokanai.hokkaido.jp horonobe.hokkaido.jp
ikeda.hokkaido.jp imakane.hokkaido.jp ishikari.hokkaido.jp iwamizawa.hokkaido.jp iwanai.hokkaido.jp
kamifurano.hokkaido.jp kamikawa.hokkaido.jp kamishihoro.hokkaido.jp kamisunagawa.hokkaido.jp kamoenai.hokkaido.jp
kayabe.hokkaido.jp kembuchi.hokkaido.jp kikonai.hokkaido.jp kimobetsu.hokkaido.jp kitahiroshima.hokkaido.jp
kitami.hokkaido.jp kiyosato.hokkaido.jp koshimizu.hokkaido.jp kunneppu.hokkaido.jp kuriyama.hokkaido.jp
kuromatsunai.hokkaido.jp kushiro.hokkaido.jp kutchan.hokkaido.jp kyowa.hokkaido.jp mashike.hokkaido.jp
matsumae.hokkaido.jp mikasa.hokkaido.jp minamifurano.hokkaido.jp mombetsu.hokkaido.jp moseushi.hokkaido.jp
mukawa.hokkaido.jp muroran.hokkaido.jp naie.hokkaido.jp nakagawa.hokkaido.jp nakasatsunai.hokkaido.jp
nakatombetsu.hokkaido.jp nanae.hokkaido.jp nanporo.hokkaido.jp nayoro.hokkaido.jp nemuro.hokkaido.jp
niikappu.hokkaido.jp niki.hokkaido.jp nishiokoppe.hokkaido.jp noboribetsu.hokkaido.jp numata.hokkaido.jp
obihiro.hokkaido.jp obira.hokkaido.jp oketo.hokkaido.jp okoppe.hokkaido.jp otaru.hokkaido.jp otobe.hokkaido.jp
otofuke.hokkaido.jp otoineppu.hokkaido.jp oumu.hokkaido.jp ozora.hokkaido.jp pippu.hokkaido.jp rankoshi.hokkaido.jp
rebun.hokkaido.jp rikubetsu.hokkaido.jp rishiri.hokkaido.jp rishirifuji.hokkaido.jp saroma.hokkaido.jp
sarufutsu.hokkaido.jp shakotan.hokkaido.jp shari.hokkaido.jp shibecha.hokkaido.jp shibetsu.hokkaido.jp
shikabe.hokkaido.jp shikaoi.hokkaido.jp shimamaki.hokkaido.jp shimizu.hokkaido.jp shimokawa.hokkaido.jp
shinshinotsu.hokkaido.jp shintoku.hokkaido.jp shiranuka.hokkaido.jp shiraoi.hokkaido.jp shiriuchi.hokkaido.jp
sobetsu.hokkaido.jp sunagawa.hokkaido.jp taiki.hokkaido.jp takasu.hokkaido.jp takikawa.hokkaido.jp
takinoue.hokkaido.jp teshikaga.hokkaido.jp tobetsu.hokkaido.jp tohma.hokkaido.jp tomakomai.hokkaido.jp
tomari.hokkaido.jp toya.hokkaido.jp toyako.hokkaido.jp toyotomi.hokkaido.jp toyoura.hokkaido.jp tsubetsu.hokkaido.jp
tsukigata.hokkaido.jp urakawa.hokkaido.jp urausu.hokkaido.jp uryu.hokkaido.jp utashinai.hokkaido.jp
wakkanai.hokkaido.jp wassamu.hokkaido.jp yakumo.hokkaido.jp yoichi.hokkaido.jp hyogo.jp aioi.hyogo.jp akashi.hyogo.jp
ako.hyogo.jp amagasaki.hyogo.jp aogaki.hyogo.jp asago.hyogo.jp ashiya.hyogo.jp awaji.hyogo.jp fukusaki.hyogo.jp
goshiki.hyogo.jp harima.hyogo.jp himeji.hyogo.jp ichikawa.hyogo.jp inagawa.hyogo.jp itami.hyogo.jp kakogawa.hyogo.jp
kamigori.hyogo.jp kamikawa.hyogo.jp kasai.hyogo.jp kasuga.hyogo.jp kawanishi.hyogo.jp miki.hyogo.jp
minamiawaji.hyogo.jp nishinomiya.hyogo.jp nishiwaki.hyogo.jp ono.hyogo.jp sanda.hyogo.jp sannan.hyogo.jp
sasayama.hyogo.jp sayo.hyogo.jp shingu.hyogo.jp shinonsen.hyogo.jp shiso.hyogo.jp sumoto.hyogo.jp taishi.hyogo.jp
taka.hyogo.jp takarazuka.hyogo.jp takasago.hyogo.jp takino.hyogo.jp tamba.hyogo.jp tatsuno.hyogo.jp toyooka.hyogo.jp
yabu.hyogo.jp yashiro.hyogo.jp yoka.hyogo.jp yokawa.hyogo.jp ibaraki.jp ami.ibaraki.jp asahi.ibaraki.jp
bando.ibaraki.jp chikusei.ibaraki.jp daigo.ibaraki.jp fujishiro.ibaraki.jp hitachi.ibaraki.jp hitachinaka.ibaraki.jp
hitachiomiya.ibaraki.jp hitachiota.ibaraki.jp ibaraki.ibaraki.jp ina.ibaraki.jp inashiki.ibaraki.jp itako.ibaraki.jp
iwama.ibaraki.jp joso.ibaraki.jp kamisu.ibaraki.jp kasama.ibaraki.jp kashima.ibaraki.jp kasumigaura.ibaraki.jp
koga.ibaraki.jp miho.ibaraki.jp mito.ibaraki.jp moriya.ibaraki.jp naka.ibaraki.jp namegata.ibaraki.jp oarai.ibaraki.jp
ogawa.ibaraki.jp omitama.ibaraki.jp ryugasaki.ibaraki.jp sakai.ibaraki.jp sakuragawa.ibaraki.jp shimodate.ibaraki.jp
shimotsuma.ibaraki.jp shirosato.ibaraki.jp sowa.ibaraki.jp suifu.ibaraki.jp takahagi.ibaraki.jp tamatsukuri.ibaraki.jp
tokai.ibaraki.jp tomobe.ibaraki.jp tone.ibaraki.jp toride.ibaraki.jp tsuchiura.ibaraki.jp tsukuba.ibaraki.jp
uchihara.ibaraki.jp ushiku.ibaraki.jp yachiyo.ibaraki.jp yamagata.ibaraki.jp yawara.ibaraki.jp yuki.ibaraki.jp
ishikawa.jp anamizu.ishikawa.jp hakui.ishikawa.jp hakusan.ishikawa.jp kaga.ishikawa.jp kahoku.ishikawa.jp
kanazawa.ishikawa.jp kawakita.ishikawa.jp komatsu.ishikawa.jp nakanoto.ishikawa.jp nanao.ishikawa.jp nomi.ishikawa.jp
nonoichi.ishikawa.jp noto.ishikawa.jp shika.ishikawa.jp suzu.ishikawa.jp tsubata.ishikawa.jp tsurugi.ishikawa.jp
uchinada.ishikawa.jp wajima.ishikawa.jp iwate.jp fudai.iwate.jp fujisawa.iwate.jp hanamaki.iwate.jp hiraizumi.iwate.jp
hirono.iwate.jp ichinohe.iwate.jp ichinoseki.iwate.jp iwaizumi.iwate.jp iwate.iwate.jp joboji.iwate.jp
kamaishi.iwate.jp kanegasaki.iwate.jp karumai.iwate.jp kawai.iwate.jp kitakami.iwate.jp kuji.iwate.jp kunohe.iwate.jp
kuzumaki.iwate.jp miyako.iwate.jp mizusawa.iwate.jp morioka.iwate.jp ninohe.iwate.jp noda.iwate.jp ofunato.iwate.jp
oshu.iwate.jp otsuchi.iwate.jp rikuzentakata.iwate.jp shiwa.iwate.jp shizukuishi.iwate.jp sumita.iwate.jp
tanohata.iwate.jp tono.iwate.jp yahaba.iwate.jp yamada.iwate.jp kagawa.jp ayagawa.kagawa.jp higashikagawa.kagawa.jp
kanonji.kagawa.jp kotohira.kagawa.jp manno.kagawa.jp marugame.kagawa.jp mitoyo.kagawa.jp naoshima.kagawa.jp
sanuki.kagawa.jp tadotsu.kagawa.jp takamatsu.kagawa.jp tonosho.kagawa.jp uchinomi.kagawa.jp utazu.kagawa.jp
zentsuji.kagawa.jp kagoshima.jp akune.kagoshima.jp amami.kagoshima.jp hioki.kagoshima.jp isa.kagoshima.jp
isen.kagoshima.jp izumi.kagoshima.jp kagoshima.kagoshima.jp kanoya.kagoshima.jp kawanabe.kagoshima.jp
kinko.kagoshima.jp kouyama.kagoshima.jp makurazaki.kagoshima.jp matsumoto.kagoshima.jp minamitane.kagoshima.jp
nakatane.kagoshima.jp nishinoomote.kagoshima.jp satsumasendai.kagoshima.jp soo.kagoshima.jp tarumizu.kagoshima.jp
yusui.kagoshima.jp kanagawa.jp aikawa.kanagawa.jp atsugi.kanagawa.jp ayase.kanagawa.jp chigasaki.kanagawa.jp
ebina.kanagawa.jp fujisawa.kanagawa.jp hadano.kanagawa.jp hakone.kanagawa.jp hiratsuka.kanagawa.jp isehara.kanagawa.jp
kaisei.kanagawa.jp kamakura.kanagawa.jp kiyokawa.kanagawa.jp matsuda.kanagawa.jp minamiashigara.kanagawa.jp
miura.kanagawa.jp nakai.kanagawa.jp ninomiya.kanagawa.jp odawara.kanagawa.jp oi.kanagawa.jp oiso.kanagawa.jp
sagamihara.kanagawa.jp samukawa.kanagawa.jp tsukui.kanagawa.jp yamakita.kanagawa.jp yamato.kanagawa.jp
yokosuka.kanagawa.jp yugawara.kanagawa.jp zama.kanagawa.jp zushi.kanagawa.jp !city.kawasaki.jp *.kawasaki.jp
!city.kitakyushu.jp *.kitakyushu.jp !city.kobe.jp *.kobe.jp kochi.jp aki.kochi.jp geisei.kochi.jp hidaka.kochi.jp
higashitsuno.kochi.jp ino.kochi.jp kagami.kochi.jp kami.kochi.jp kitagawa.kochi.jp kochi.kochi.jp mihara.kochi.jp
motoyama.kochi.jp muroto.kochi.jp nahari.kochi.jp nakamura.kochi.jp nankoku.kochi.jp nishitosa.kochi.jp
niyodogawa.kochi.jp ochi.kochi.jp okawa.kochi.jp otoyo.kochi.jp otsuki.kochi.jp sakawa.kochi.jp sukumo.kochi.jp
susaki.kochi.jp tosa.kochi.jp tosashimizu.kochi.jp toyo.kochi.jp tsuno.kochi.jp umaji.kochi.jp yasuda.kochi.jp
yusuhara.kochi.jp kumamoto.jp amakusa.kumamoto.jp arao.kumamoto.jp aso.kumamoto.jp choyo.kumamoto.jp
gyokuto.kumamoto.jp kamiamakusa.kumamoto.jp kikuchi.kumamoto.jp kumamoto.kumamoto.jp mashiki.kumamoto.jp
mifune.kumamoto.jp minamata.kumamoto.jp minamioguni.kumamoto.jp nagasu.kumamoto.jp nishihara.kumamoto.jp
oguni.kumamoto.jp ozu.kumamoto.jp sumoto.kumamoto.jp takamori.kumamoto.jp uki.kumamoto.jp uto.kumamoto.jp
yamaga.kumamoto.jp yamato.kumamoto.jp yatsushiro.kumamoto.jp kyoto.jp ayabe.kyoto.jp fukuchiyama.kyoto.jp
higashiyama.kyoto.jp ide.kyoto.jp ine.kyoto.jp joyo.kyoto.jp kameoka.kyoto.jp kamo.kyoto.jp kita.kyoto.jp
kizu.kyoto.jp kumiyama.kyoto.jp kyotamba.kyoto.jp kyotanabe.kyoto.jp kyotango.kyoto.jp maizuru.kyoto.jp
minami.kyoto.jp minamiyamashiro.kyoto.jp miyazu.kyoto.jp muko.kyoto.jp nagaokakyo.kyoto.jp nakagyo.kyoto.jp
nantan.kyoto.jp oyamazaki.kyoto.jp sakyo.kyoto.jp seika.kyoto.jp tanabe.kyoto.jp uji.kyoto.jp ujitawara.kyoto.jp
wazuka.kyoto.jp yamashina.kyoto.jp yawata.kyoto.jp lg.jp mie.jp asahi.mie.jp inabe.mie.jp ise.mie.jp kameyama.mie.jp
kawagoe.mie.jp kiho.mie.jp kisosaki.mie.jp kiwa.mie.jp komono.mie.jp kumano.mie.jp kuwana.mie.jp matsusaka.mie.jp
meiwa.mie.jp mihama.mie.jp minamiise.mie.jp misugi.mie.jp miyama.mie.jp nabari.mie.jp shima.mie.jp suzuka.mie.jp
tado.mie.jp taiki.mie.jp taki.mie.jp tamaki.mie.jp toba.mie.jp tsu.mie.jp udono.mie.jp ureshino.mie.jp watarai.mie.jp
yokkaichi.mie.jp miyagi.jp furukawa.miyagi.jp higashimatsushima.miyagi.jp ishinomaki.miyagi.jp iwanuma.miyagi.jp
kakuda.miyagi.jp kami.miyagi.jp kawasaki.miyagi.jp marumori.miyagi.jp matsushima.miyagi.jp minamisanriku.miyagi.jp
misato.miyagi.jp murata.miyagi.jp natori.miyagi.jp ogawara.miyagi.jp ohira.miyagi.jp onagawa.miyagi.jp osaki.miyagi.jp
rifu.miyagi.jp semine.miyagi.jp shibata.miyagi.jp shichikashuku.miyagi.jp shikama.miyagi.jp shiogama.miyagi.jp
shiroishi.miyagi.jp tagajo.miyagi.jp taiwa.miyagi.jp tome.miyagi.jp tomiya.miyagi.jp wakuya.miyagi.jp watari.miyagi.jp
yamamoto.miyagi.jp zao.miyagi.jp miyazaki.jp aya.miyazaki.jp ebino.miyazaki.jp gokase.miyazaki.jp hyuga.miyazaki.jp
kadogawa.miyazaki.jp kawaminami.miyazaki.jp kijo.miyazaki.jp kitagawa.miyazaki.jp kitakata.miyazaki.jp
kitaura.miyazaki.jp kobayashi.miyazaki.jp kunitomi.miyazaki.jp kushima.miyazaki.jp mimata.miyazaki.jp
miyakonojo.miyazaki.jp miyazaki.miyazaki.jp morotsuka.miyazaki.jp nichinan.miyazaki.jp nishimera.miyazaki.jp
nobeoka.miyazaki.jp saito.miyazaki.jp shiiba.miyazaki.jp shintomi.miyazaki.jp takaharu.miyazaki.jp
takanabe.miyazaki.jp takazaki.miyazaki.jp tsuno.miyazaki.jp nagano.jp achi.nagano.jp agematsu.nagano.jp anan.nagano.jp
aoki.nagano.jp asahi.nagano.jp azumino.nagano.jp chikuhoku.nagano.jp chikuma.nagano.jp chino.nagano.jp
fujimi.nagano.jp hakuba.nagano.jp hara.nagano.jp hiraya.nagano.jp iida.nagano.jp iijima.nagano.jp iiyama.nagano.jp
iizuna.nagano.jp ikeda.nagano.jp ikusaka.nagano.jp ina.nagano.jp karuizawa.nagano.jp kawakami.nagano.jp kiso.nagano.jp
kisofukushima.nagano.jp kitaaiki.nagano.jp komagane.nagano.jp komoro.nagano.jp matsukawa.nagano.jp matsumoto.nagano.jp
miasa.nagano.jp minamiaiki.nagano.jp minamimaki.nagano.jp minamiminowa.nagano.jp minowa.nagano.jp miyada.nagano.jp
miyota.nagano.jp mochizuki.nagano.jp nagano.nagano.jp nagawa.nagano.jp nagiso.nagano.jp nakagawa.nagano.jp
nakano.nagano.jp nozawaonsen.nagano.jp obuse.nagano.jp ogawa.nagano.jp okaya.nagano.jp omachi.nagano.jp omi.nagano.jp
ookuwa.nagano.jp ooshika.nagano.jp otaki.nagano.jp otari.nagano.jp sakae.nagano.jp sakaki.nagano.jp saku.nagano.jp
sakuho.nagano.jp shimosuwa.nagano.jp shinanomachi.nagano.jp shiojiri.nagano.jp suwa.nagano.jp suzaka.nagano.jp
takagi.nagano.jp takamori.nagano.jp takayama.nagano.jp tateshina.nagano.jp tatsuno.nagano.jp togakushi.nagano.jp
togura.nagano.jp tomi.nagano.jp ueda.nagano.jp wada.nagano.jp yamagata.nagano.jp yamanouchi.nagano.jp yasaka.nagano.jp
yasuoka.nagano.jp nagasaki.jp chijiwa.nagasaki.jp futsu.nagasaki.jp goto.nagasaki.jp hasami.nagasaki.jp
hirado.nagasaki.jp iki.nagasaki.jp isahaya.nagasaki.jp kawatana.nagasaki.jp kuchinotsu.nagasaki.jp
matsuura.nagasaki.jp nagasaki.nagasaki.jp obama.nagasaki.jp omura.nagasaki.jp oseto.nagasaki.jp saikai.nagasaki.jp
sasebo.nagasaki.jp seihi.nagasaki.jp shimabara.nagasaki.jp shinkamigoto.nagasaki.jp togitsu.nagasaki.jp
tsushima.nagasaki.jp unzen.nagasaki.jp !city.nagoya.jp *.nagoya.jp nara.jp ando.nara.jp gose.nara.jp heguri.nara.jp
higashiyoshino.nara.jp ikaruga.nara.jp ikoma.nara.jp kamikitayama.nara.jp kanmaki.nara.jp kashiba.nara.jp
kashihara.nara.jp katsuragi.nara.jp kawai.nara.jp kawakami.nara.jp kawanishi.nara.jp koryo.nara.jp kurotaki.nara.jp
mitsue.nara.jp miyake.nara.jp nara.nara.jp nosegawa.nara.jp oji.nara.jp ouda.nara.jp oyodo.nara.jp sakurai.nara.jp
sango.nara.jp shimoichi.nara.jp shimokitayama.nara.jp shinjo.nara.jp soni.nara.jp takatori.nara.jp tawaramoto.nara.jp
tenkawa.nara.jp tenri.nara.jp uda.nara.jp yamatokoriyama.nara.jp yamatotakada.nara.jp yamazoe.nara.jp yoshino.nara.jp
ne.jp niigata.jp aga.niigata.jp agano.niigata.jp gosen.niigata.jp itoigawa.niigata.jp izumozaki.niigata.jp
joetsu.niigata.jp kamo.niigata.jp kariwa.niigata.jp kashiwazaki.niigata.jp minamiuonuma.niigata.jp mitsuke.niigata.jp
muika.niigata.jp murakami.niigata.jp myoko.niigata.jp nagaoka.niigata.jp niigata.niigata.jp ojiya.niigata.jp
omi.niigata.jp sado.niigata.jp sanjo.niigata.jp seiro.niigata.jp seirou.niigata.jp sekikawa.niigata.jp
shibata.niigata.jp tagami.niigata.jp tainai.niigata.jp tochio.niigata.jp tokamachi.niigata.jp tsubame.niigata.jp
tsunan.niigata.jp uonuma.niigata.jp yahiko.niigata.jp yoita.niigata.jp yuzawa.niigata.jp oita.jp beppu.oita.jp
bungoono.oita.jp bungotakada.oita.jp hasama.oita.jp hiji.oita.jp himeshima.oita.jp hita.oita.jp kamitsue.oita.jp
kokonoe.oita.jp kuju.oita.jp kunisaki.oita.jp kusu.oita.jp oita.oita.jp saiki.oita.jp taketa.oita.jp tsukumi.oita.jp
usa.oita.jp usuki.oita.jp yufu.oita.jp okayama.jp akaiwa.okayama.jp asakuchi.okayama.jp bizen.okayama.jp
hayashima.okayama.jp ibara.okayama.jp kagamino.okayama.jp kasaoka.okayama.jp kibichuo.okayama.jp kumenan.okayama.jp
kurashiki.okayama.jp maniwa.okayama.jp misaki.okayama.jp nagi.okayama.jp niimi.okayama.jp nishiawakura.okayama.jp
okayama.okayama.jp satosho.okayama.jp setouchi.okayama.jp shinjo.okayama.jp shoo.okayama.jp soja.okayama.jp
takahashi.okayama.jp tamano.okayama.jp tsuyama.okayama.jp wake.okayama.jp yakage.okayama.jp okinawa.jp
aguni.okinawa.jp ginowan.okinawa.jp ginoza.okinawa.jp gushikami.okinawa.jp haebaru.okinawa.jp higashi.okinawa.jp
hirara.okinawa.jp iheya.okinawa.jp ishigaki.okinawa.jp ishikawa.okinawa.jp itoman.okinawa.jp izena.okinawa.jp
kadena.okinawa.jp kin.okinawa.jp kitadaito.okinawa.jp kitanakagusuku.okinawa.jp kumejima.okinawa.jp
kunigami.okinawa.jp minamidaito.okinawa.jp motobu.okinawa.jp nago.okinawa.jp naha.okinawa.jp nakagusuku.okinawa.jp
nakijin.okinawa.jp nanjo.okinawa.jp nishihara.okinawa.jp ogimi.okinawa.jp okinawa.okinawa.jp onna.okinawa.jp
shimoji.okinawa.jp taketomi.okinawa.jp tarama.okinawa.jp tokashiki.okinawa.jp tomigusuku.okinawa.jp tonaki.okinawa.jp
urasoe.okinawa.jp uruma.okinawa.jp yaese.okinawa.jp yomitan.okinawa.jp yonabaru.okinawa.jp yonaguni.okinawa.jp
zamami.okinawa.jp or.jp osaka.jp abeno.osaka.jp chihayaakasaka.osaka.jp chuo.osaka.jp daito.osaka.jp
fujiidera.osaka.jp habikino.osaka.jp hannan.osaka.jp higashiosaka.osaka.jp higashisumiyoshi.osaka.jp
higashiyodogawa.osaka.jp hirakata.osaka.jp ibaraki.osaka.jp ikeda.osaka.jp izumi.osaka.jp izumiotsu.osaka.jp
izumisano.osaka.jp kadoma.osaka.jp kaizuka.osaka.jp kanan.osaka.jp kashiwara.osaka.jp katano.osaka.jp
kawachinagano.osaka.jp kishiwada.osaka.jp kita.osaka.jp kumatori.osaka.jp matsubara.osaka.jp minato.osaka.jp
minoh.osaka.jp misaki.osaka.jp moriguchi.osaka.jp neyagawa.osaka.jp nishi.osaka.jp nose.osaka.jp osakasayama.osaka.jp
sakai.osaka.jp sayama.osaka.jp sennan.osaka.jp settsu.osaka.jp shijonawate.osaka.jp shimamoto.osaka.jp suita.osaka.jp
tadaoka.osaka.jp taishi.osaka.jp tajiri.osaka.jp takaishi.osaka.jp takatsuki.osaka.jp tondabayashi.osaka.jp
toyonaka.osaka.jp toyono.osaka.jp yao.osaka.jp saga.jp ariake.saga.jp arita.saga.jp fukudomi.saga.jp genkai.saga.jp
hamatama.saga.jp hizen.saga.jp imari.saga.jp kamimine.saga.jp kanzaki.saga.jp karatsu.saga.jp kashima.saga.jp
kitagata.saga.jp kitahata.saga.jp kiyama.saga.jp kouhoku.saga.jp kyuragi.saga.jp nishiarita.saga.jp ogi.saga.jp
omachi.saga.jp ouchi.saga.jp saga.saga.jp shiroishi.saga.jp taku.saga.jp tara.saga.jp tosu.saga.jp yoshinogari.saga.jp
saitama.jp arakawa.saitama.jp asaka.saitama.jp chichibu.saitama.jp fujimi.saitama.jp fujimino.saitama.jp
fukaya.saitama.jp hanno.saitama.jp hanyu.saitama.jp hasuda.saitama.jp hatogaya.saitama.jp hatoyama.saitama.jp
hidaka.saitama.jp higashichichibu.saitama.jp higashimatsuyama.saitama.jp honjo.saitama.jp ina.saitama.jp
iruma.saitama.jp iwatsuki.saitama.jp kamiizumi.saitama.jp kamikawa.saitama.jp kamisato.saitama.jp kasukabe.saitama.jp
kawagoe.saitama.jp kawaguchi.saitama.jp kawajima.saitama.jp kazo.saitama.jp kitamoto.saitama.jp koshigaya.saitama.jp
kounosu.saitama.jp kuki.saitama.jp kumagaya.saitama.jp matsubushi.saitama.jp minano.saitama.jp misato.saitama.jp
miyashiro.saitama.jp miyoshi.saitama.jp moroyama.saitama.jp nagatoro.saitama.jp namegawa.saitama.jp niiza.saitama.jp
ogano.saitama.jp ogawa.saitama.jp ogose.saitama.jp okegawa.saitama.jp omiya.saitama.jp otaki.saitama.jp
ranzan.saitama.jp ryokami.saitama.jp saitama.saitama.jp sakado.saitama.jp satte.saitama.jp sayama.saitama.jp
shiki.saitama.jp shiraoka.saitama.jp soka.saitama.jp sugito.saitama.jp toda.saitama.jp tokigawa.saitama.jp
tokorozawa.saitama.jp tsurugashima.saitama.jp urawa.saitama.jp warabi.saitama.jp yashio.saitama.jp yokoze.saitama.jp
yono.saitama.jp yorii.saitama.jp yoshida.saitama.jp yoshikawa.saitama.jp yoshimi.saitama.jp !city.sapporo.jp
*.sapporo.jp !city.sendai.jp *.sendai.jp shiga.jp aisho.shiga.jp gamo.shiga.jp higashiomi.shiga.jp hikone.shiga.jp
koka.shiga.jp konan.shiga.jp kosei.shiga.jp koto.shiga.jp kusatsu.shiga.jp maibara.shiga.jp moriyama.shiga.jp
nagahama.shiga.jp nishiazai.shiga.jp notogawa.shiga.jp omihachiman.shiga.jp otsu.shiga.jp ritto.shiga.jp
ryuoh.shiga.jp takashima.shiga.jp takatsuki.shiga.jp torahime.shiga.jp toyosato.shiga.jp yasu.shiga.jp shimane.jp
akagi.shimane.jp ama.shimane.jp gotsu.shimane.jp hamada.shimane.jp higashiizumo.shimane.jp hikawa.shimane.jp
hikimi.shimane.jp izumo.shimane.jp kakinoki.shimane.jp masuda.shimane.jp matsue.shimane.jp misato.shimane.jp
nishinoshima.shimane.jp ohda.shimane.jp okinoshima.shimane.jp okuizumo.shimane.jp shimane.shimane.jp tamayu.shimane.jp
tsuwano.shimane.jp unnan.shimane.jp yakumo.shimane.jp yasugi.shimane.jp yatsuka.shimane.jp shizuoka.jp
arai.shizuoka.jp atami.shizuoka.jp fuji.shizuoka.jp fujieda.shizuoka.jp fujikawa.shizuoka.jp fujinomiya.shizuoka.jp
fukuroi.shizuoka.jp gotemba.shizuoka.jp haibara.shizuoka.jp hamamatsu.shizuoka.jp higashiizu.shizuoka.jp
ito.shizuoka.jp iwata.shizuoka.jp izu.shizuoka.jp izunokuni.shizuoka.jp kakegawa.shizuoka.jp kannami.shizuoka.jp
kawanehon.shizuoka.jp kawazu.shizuoka.jp kikugawa.shizuoka.jp kosai.shizuoka.jp makinohara.shizuoka.jp
matsuzaki.shizuoka.jp minamiizu.shizuoka.jp mishima.shizuoka.jp morimachi.shizuoka.jp nishiizu.shizuoka.jp
numazu.shizuoka.jp omaezaki.shizuoka.jp shimada.shizuoka.jp shimizu.shizuoka.jp shimoda.shizuoka.jp
shizuoka.shizuoka.jp susono.shizuoka.jp yaizu.shizuoka.jp yoshida.shizuoka.jp tochigi.jp ashikaga.tochigi.jp
bato.tochigi.jp haga.tochigi.jp ichikai.tochigi.jp iwafune.tochigi.jp kaminokawa.tochigi.jp kanuma.tochigi.jp
karasuyama.tochigi.jp kuroiso.tochigi.jp mashiko.tochigi.jp mibu.tochigi.jp moka.tochigi.jp motegi.tochigi.jp
nasu.tochigi.jp nasushiobara.tochigi.jp nikko.tochigi.jp nishikata.tochigi.jp nogi.tochigi.jp ohira.tochigi.jp
ohtawara.tochigi.jp oyama.tochigi.jp sakura.tochigi.jp sano.tochigi.jp shimotsuke.tochigi.jp shioya.tochigi.jp
takanezawa.tochigi.jp tochigi.tochigi.jp tsuga.tochigi.jp ujiie.tochigi.jp utsunomiya.tochigi.jp yaita.tochigi.jp
tokushima.jp aizumi.tokushima.jp anan.tokushima.jp ichiba.tokushima.jp itano.tokushima.jp kainan.tokushima.jp
komatsushima.tokushima.jp matsushige.tokushima.jp mima.tokushima.jp minami.tokushima.jp miyoshi.tokushima.jp
mugi.tokushima.jp nakagawa.tokushima.jp naruto.tokushima.jp sanagochi.tokushima.jp shishikui.tokushima.jp
tokushima.tokushima.jp wajiki.tokushima.jp tokyo.jp adachi.tokyo.jp akiruno.tokyo.jp akishima.tokyo.jp
aogashima.tokyo.jp arakawa.tokyo.jp bunkyo.tokyo.jp chiyoda.tokyo.jp chofu.tokyo.jp chuo.tokyo.jp edogawa.tokyo.jp
fuchu.tokyo.jp fussa.tokyo.jp hachijo.tokyo.jp hachioji.tokyo.jp hamura.tokyo.jp higashikurume.tokyo.jp
higashimurayama.tokyo.jp higashiyamato.tokyo.jp hino.tokyo.jp hinode.tokyo.jp hinohara.tokyo.jp inagi.tokyo.jp
itabashi.tokyo.jp katsushika.tokyo.jp kita.tokyo.jp kiyose.tokyo.jp kodaira.tokyo.jp koganei.tokyo.jp
kokubunji.tokyo.jp komae.tokyo.jp koto.tokyo.jp kouzushima.tokyo.jp kunitachi.tokyo.jp machida.tokyo.jp
meguro.tokyo.jp minato.tokyo.jp mitaka.tokyo.jp mizuho.tokyo.jp musashimurayama.tokyo.jp musashino.tokyo.jp
nakano.tokyo.jp nerima.tokyo.jp ogasawara.tokyo.jp okutama.tokyo.jp ome.tokyo.jp oshima.tokyo.jp ota.tokyo.jp
setagaya.tokyo.jp shibuya.tokyo.jp shinagawa.tokyo.jp shinjuku.tokyo.jp suginami.tokyo.jp sumida.tokyo.jp
tachikawa.tokyo.jp taito.tokyo.jp tama.tokyo.jp toshima.tokyo.jp tottori.jp chizu.tottori.jp hino.tottori.jp
kawahara.tottori.jp koge.tottori.jp kotoura.tottori.jp misasa.tottori.jp nanbu.tottori.jp nichinan.tottori.jp
sakaiminato.tottori.jp tottori.tottori.jp wakasa.tottori.jp yazu.tottori.jp yonago.tottori.jp toyama.jp
asahi.toyama.jp fuchu.toyama.jp fukumitsu.toyama.jp funahashi.toyama.jp himi.toyama.jp imizu.toyama.jp inami.toyama.jp
johana.toyama.jp kamiichi.toyama.jp kurobe.toyama.jp nakaniikawa.toyama.jp namerikawa.toyama.jp nanto.toyama.jp
nyuzen.toyama.jp oyabe.toyama.jp taira.toyama.jp takaoka.toyama.jp tateyama.toyama.jp toga.toyama.jp tonami.toyama.jp
toyama.toyama.jp unazuki.toyama.jp uozu.toyama.jp yamada.toyama.jp wakayama.jp arida.wakayama.jp aridagawa.wakayama.jp
gobo.wakayama.jp hashimoto.wakayama.jp hidaka.wakayama.jp hirogawa.wakayama.jp inami.wakayama.jp iwade.wakayama.jp
kainan.wakayama.jp kamitonda.wakayama.jp katsuragi.wakayama.jp kimino.wakayama.jp kinokawa.wakayama.jp
kitayama.wakayama.jp koya.wakayama.jp koza.wakayama.jp kozagawa.wakayama.jp kudoyama.wakayama.jp kushimoto.wakayama.jp
mihama.wakayama.jp misato.wakayama.jp nachikatsuura.wakayama.jp shingu.wakayama.jp shirahama.wakayama.jp
taiji.wakayama.jp tanabe.wakayama.jp wakayama.wakayama.jp yuasa.wakayama.jp yura.wakayama.jp yamagata.jp
asahi.yamagata.jp funagata.yamagata.jp higashine.yamagata.jp iide.yamagata.jp kahoku.yamagata.jp
kaminoyama.yamagata.jp kaneyama.yamagata.jp kawanishi.yamagata.jp mamurogawa.yamagata.jp mikawa.yamagata.jp
murayama.yamagata.jp nagai.yamagata.jp nakayama.yamagata.jp nanyo.yamagata.jp nishikawa.yamagata.jp
obanazawa.yamagata.jp oe.yamagata.jp oguni.yamagata.jp ohkura.yamagata.jp oishida.yamagata.jp sagae.yamagata.jp
sakata.yamagata.jp sakegawa.yamagata.jp shinjo.yamagata.jp shirataka.yamagata.jp shonai.yamagata.jp
takahata.yamagata.jp tendo.yamagata.jp tozawa.yamagata.jp tsuruoka.yamagata.jp yamagata.yamagata.jp
yamanobe.yamagata.jp yonezawa.yamagata.jp yuza.yamagata.jp yamaguchi.jp abu.yamaguchi.jp hagi.yamaguchi.jp
hikari.yamaguchi.jp hofu.yamaguchi.jp iwakuni.yamaguchi.jp kudamatsu.yamaguchi.jp mitou.yamaguchi.jp
nagato.yamaguchi.jp oshima.yamaguchi.jp shimonoseki.yamaguchi.jp shunan.yamaguchi.jp tabuse.yamaguchi.jp
tokuyama.yamaguchi.jp toyota.yamaguchi.jp ube.yamaguchi.jp yuu.yamaguchi.jp yamanashi.jp chuo.yamanashi.jp
doshi.yamanashi.jp fuefuki.yamanashi.jp fujikawa.yamanashi.jp fujikawaguchiko.yamanashi.jp fujiyoshida.yamanashi.jp
hayakawa.yamanashi.jp hokuto.yamanashi.jp ichikawamisato.yamanashi.jp kai.yamanashi.jp kofu.yamanashi.jp
koshu.yamanashi.jp kosuge.yamanashi.jp minami-alps.yamanashi.jp minobu.yamanashi.jp nakamichi.yamanashi.jp
nanbu.yamanashi.jp narusawa.yamanashi.jp nirasaki.yamanashi.jp nishikatsura.yamanashi.jp oshino.yamanashi.jp
otsuki.yamanashi.jp showa.yamanashi.jp tabayama.yamanashi.jp tsuru.yamanashi.jp uenohara.yamanashi.jp
yamanakako.yamanashi.jp yamanashi.yamanashi.jp !city.yokohama.jp *.yokohama.jp 三重.jp 京都.jp 佐賀.jp 兵庫.jp 北海道.jp 千葉.jp
和歌山.jp 埼玉.jp 大分.jp 大阪.jp 奈良.jp 宮城.jp 宮崎.jp 富山.jp 山口.jp 山形.jp 山梨.jp 岐阜.jp 岡山.jp 岩手.jp 島根.jp 広島.jp 徳島.jp 愛媛.jp 愛知.jp
新潟.jp 東京.jp 栃木.jp 沖縄.jp 滋賀.jp 熊本.jp 石川.jp 神奈川.jp 福井.jp 福岡.jp 福島.jp 秋田.jp 群馬.jp 茨城.jp 長崎.jp 長野.jp 青森.jp 静岡.jp 香川.jp
高知.jp 鳥取.jp 鹿児島.jp ac.ke co.ke go.ke info.ke me.ke mobi.ke ne.ke or.ke sc.ke com.kg edu.kg gov.kg mil.kg net.kg org.kg
*.kh biz.ki com.ki edu.ki gov.ki info.ki net.ki org.ki ass.km asso.km com.km coop.km edu.km gouv.km gov.km medecin.km
mil.km nom.km notaires.km org.km pharmaciens.km prd.km presse.km tm.km veterinaire.km edu.kn gov.kn net.kn org.kn
com.kp edu.kp gov.kp org.kp rep.kp tra.kp ac.kr busan.kr chungbuk.kr chungnam.kr co.kr daegu.kr daejeon.kr es.kr
gangwon.kr go.kr gwangju.kr gyeongbuk.kr gyeonggi.kr gyeongnam.kr hs.kr incheon.kr jeju.kr jeonbuk.kr jeonnam.kr kg.kr
mil.kr ms.kr ne.kr or.kr pe.kr re.kr sc.kr seoul.kr ulsan.kr com.kw edu.kw emb.kw gov.kw ind.kw net.kw org.kw com.ky
edu.ky net.ky org.ky com.kz edu.kz gov.kz mil.kz net.kz org.kz com.la edu.la gov.la info.la int.la net.la org.la
per.la com.lb edu.lb gov.lb net.lb org.lb co.lc com.lc edu.lc gov.lc net.lc org.lc ac.lk assn.lk com.lk edu.lk gov.lk
grp.lk hotel.lk int.lk ltd.lk net.lk ngo.lk org.lk sch.lk soc.lk web.lk com.lr edu.lr gov.lr net.lr org.lr ac.ls
biz.ls co.ls edu.ls gov.ls info.ls net.ls org.ls sc.ls gov.lt asn.lv com.lv conf.lv edu.lv gov.lv id.lv mil.lv net.lv
org.lv com.ly edu.ly gov.ly id.ly med.ly net.ly org.ly plc.ly sch.ly ac.ma co.ma gov.ma net.ma org.ma press.ma asso.mc
tm.mc ac.me co.me edu.me gov.me its.me net.me org.me priv.me co.mg com.mg edu.mg gov.mg mil.mg nom.mg org.mg prd.mg
tm.mg com.mk edu.mk gov.mk inf.mk name.mk net.mk org.mk com.ml edu.ml gouv.ml gov.ml net.ml org.ml presse.ml *.mm
edu.mn gov.mn org.mn com.mo edu.mo gov.mo net.mo org.mo gov.mr com.ms edu.ms gov.ms net.ms org.ms com.mt edu.mt net.mt
org.mt ac.mu co.mu com.mu gov.mu net.mu or.mu org.mu academy.museum agriculture.museum air.museum airguard.museum
alabama.museum alaska.museum amber.museum ambulance.museum american.museum americana.museum americanantiques.museum
americanart.museum amsterdam.museum and.museum annefrank.museum anthro.museum anthropology.museum antiques.museum
aquarium.museum arboretum.museum archaeological.museum archaeology.museum architecture.museum art.museum
artanddesign.museum artcenter.museum artdeco.museum arteducation.museum artgallery.museum arts.museum
artsandcrafts.museum asmatart.museum assassination.museum assisi.museum association.museum astronomy.museum
atlanta.museum austin.museum australia.museum automotive.museum aviation.museum axis.museum badajoz.museum
baghdad.museum bahn.museum bale.museum baltimore.museum barcelona.museum baseball.museum basel.museum baths.museum
bauern.museum beauxarts.museum beeldengeluid.museum bellevue.museum bergbau.museum berkeley.museum berlin.museum
bern.museum bible.museum bilbao.museum bill.museum birdart.museum birthplace.museum bonn.museum boston.museum
botanical.museum botanicalgarden.museum botanicgarden.museum botany.museum brandywinevalley.museum brasil.museum
bristol.museum british.museum britishcolumbia.museum broadcast.museum brunel.museum brussel.museum brussels.museum
bruxelles.museum building.museum burghof.museum bus.museum bushey.museum cadaques.museum california.museum
cambridge.museum can.museum canada.museum capebreton.museum carrier.museum cartoonart.museum casadelamoneda.museum
castle.museum castres.museum celtic.museum center.museum chattanooga.museum cheltenham.museum chesapeakebay.museum
chicago.museum children.museum childrens.museum childrensgarden.museum chiropractic.museum chocolate.museum
christiansburg.museum cincinnati.museum cinema.museum circus.museum civilisation.museum civilization.museum
civilwar.museum clinton.museum clock.museum coal.museum coastaldefence.museum cody.museum coldwar.museum
collection.museum colonialwilliamsburg.museum coloradoplateau.museum columbia.museum columbus.museum
communication.museum communications.museum community.museum computer.museum computerhistory.museum comunicações.museum
contemporary.museum contemporaryart.museum convent.museum copenhagen.museum corporation.museum
correios-e-telecomunicações.museum corvette.museum costume.museum countryestate.museum county.museum crafts.museum
cranbrook.museum creation.museum cultural.museum culturalcenter.museum culture.museum cyber.museum cymru.museum
dali.museum dallas.museum database.museum ddr.museum decorativearts.museum delaware.museum delmenhorst.museum
denmark.museum depot.museum design.museum detroit.museum dinosaur.museum discovery.museum dolls.museum donostia.museum
durham.museum eastafrica.museum eastcoast.museum education.museum educational.museum egyptian.museum eisenbahn.museum
elburg.museum elvendrell.museum embroidery.museum encyclopedic.museum england.museum entomology.museum
environment.museum environmentalconservation.museum epilepsy.museum essex.museum estate.museum ethnology.museum
exeter.museum exhibition.museum family.museum farm.museum farmequipment.museum farmers.museum farmstead.museum
field.museum figueres.museum filatelia.museum film.museum fineart.museum finearts.museum finland.museum
flanders.museum florida.museum force.museum fortmissoula.museum fortworth.museum foundation.museum francaise.museum
frankfurt.museum franziskaner.museum freemasonry.museum freiburg.museum fribourg.museum frog.museum fundacio.museum
furniture.museum gallery.museum garden.museum gateway.museum geelvinck.museum gemological.museum geology.museum
georgia.museum giessen.museum glas.museum glass.museum gorge.museum grandrapids.museum graz.museum guernsey.museum
halloffame.museum hamburg.museum handson.museum harvestcelebration.museum hawaii.museum health.museum
heimatunduhren.museum hellas.museum helsinki.museum hembygdsforbund.museum heritage.museum histoire.museum
historical.museum historicalsociety.museum historichouses.museum historisch.museum historisches.museum history.museum
historyofscience.museum horology.museum house.museum humanities.museum illustration.museum imageandsound.museum
indian.museum indiana.museum indianapolis.museum indianmarket.museum intelligence.museum interactive.museum
iraq.museum iron.museum isleofman.museum jamison.museum jefferson.museum jerusalem.museum jewelry.museum jewish.museum
jewishart.museum jfk.museum journalism.museum judaica.museum judygarland.museum juedisches.museum juif.museum
karate.museum karikatur.museum kids.museum koebenhavn.museum koeln.museum kunst.museum kunstsammlung.museum
kunstunddesign.museum labor.museum labour.museum lajolla.museum lancashire.museum landes.museum lans.museum
larsson.museum lewismiller.museum lincoln.museum linz.museum living.museum livinghistory.museum localhistory.museum
london.museum losangeles.museum louvre.museum loyalist.museum lucerne.museum luxembourg.museum luzern.museum
läns.museum mad.museum madrid.museum mallorca.museum manchester.museum mansion.museum mansions.museum manx.museum
marburg.museum maritime.museum maritimo.museum maryland.museum marylhurst.museum media.museum medical.museum
medizinhistorisches.museum meeres.museum memorial.museum mesaverde.museum michigan.museum midatlantic.museum
military.museum mill.museum miners.museum mining.museum minnesota.museum missile.museum missoula.museum modern.museum
moma.museum money.museum monmouth.museum monticello.museum montreal.museum moscow.museum motorcycle.museum
muenchen.museum muenster.museum mulhouse.museum muncie.museum museet.museum museumcenter.museum
museumvereniging.museum music.museum national.museum nationalfirearms.museum nationalheritage.museum
nativeamerican.museum naturalhistory.museum naturalhistorymuseum.museum naturalsciences.museum nature.museum
naturhistorisches.museum natuurwetenschappen.museum naumburg.museum naval.museum nebraska.museum neues.museum
newhampshire.museum newjersey.museum newmexico.museum newport.museum newspaper.museum newyork.museum niepce.museum
norfolk.museum north.museum nrw.museum nyc.museum nyny.museum oceanographic.museum oceanographique.museum omaha.museum
online.museum ontario.museum openair.museum oregon.museum oregontrail.museum otago.museum oxford.museum pacific.museum
paderborn.museum palace.museum paleo.museum palmsprings.museum panama.museum paris.museum pasadena.museum
pharmacy.museum philadelphia.museum philadelphiaarea.museum philately.museum phoenix.museum photography.museum
pilots.museum pittsburgh.museum planetarium.museum plantation.museum plants.museum plaza.museum portal.museum
portland.museum portlligat.museum posts-and-telecommunications.museum preservation.museum presidio.museum press.museum
project.museum public.museum pubol.museum quebec.museum railroad.museum railway.museum research.museum
resistance.museum riodejaneiro.museum rochester.museum rockart.museum roma.museum russia.museum saintlouis.museum
salem.museum salvadordali.museum salzburg.museum sandiego.museum sanfrancisco.museum santabarbara.museum
santacruz.museum santafe.museum saskatchewan.museum satx.museum savannahga.museum schlesisches.museum
schoenbrunn.museum schokoladen.museum school.museum schweiz.museum science.museum science-fiction.museum
scienceandhistory.museum scienceandindustry.museum sciencecenter.museum sciencecenters.museum sciencehistory.museum
sciences.museum sciencesnaturelles.museum scotland.museum seaport.museum settlement.museum settlers.museum
shell.museum sherbrooke.museum sibenik.museum silk.museum ski.museum skole.museum society.museum sologne.museum
soundandvision.museum southcarolina.museum southwest.museum space.museum spy.museum square.museum stadt.museum
stalbans.museum starnberg.museum state.museum stateofdelaware.museum station.museum steam.museum steiermark.museum
stjohn.museum stockholm.museum stpetersburg.museum stuttgart.museum suisse.museum surgeonshall.museum surrey.museum
svizzera.museum sweden.museum sydney.museum tank.museum tcm.museum technology.museum telekommunikation.museum
television.museum texas.museum textile.museum theater.museum time.museum timekeeping.museum topology.museum
torino.museum touch.museum town.museum transport.museum tree.museum trolley.museum trust.museum trustee.museum
uhren.museum ulm.museum undersea.museum university.museum usa.museum usantiques.museum usarts.museum
uscountryestate.museum usculture.museum usdecorativearts.museum usgarden.museum ushistory.museum ushuaia.museum
uslivinghistory.museum utah.museum uvic.museum valley.museum vantaa.museum versailles.museum viking.museum
village.museum virginia.museum virtual.museum virtuel.museum vlaanderen.museum volkenkunde.museum wales.museum
wallonie.museum war.museum washingtondc.museum watch-and-clock.museum watchandclock.museum western.museum
westfalen.museum whaling.museum wildlife.museum williamsburg.museum windmill.museum workshop.museum york.museum
yorkshire.museum yosemite.museum youth.museum zoological.museum zoology.museum иком.museum ירושלים.museum aero.mv
biz.mv com.mv coop.mv edu.mv gov.mv info.mv int.mv mil.mv museum.mv name.mv net.mv org.mv pro.mv ac.mw biz.mw co.mw
com.mw coop.mw edu.mw gov.mw int.mw museum.mw net.mw org.mw com.mx edu.mx gob.mx net.mx org.mx biz.my com.my edu.my
gov.my mil.my name.my net.my org.my ac.mz adv.mz co.mz edu.mz gov.mz mil.mz net.mz org.mz ca.na cc.na co.na com.na
dr.na in.na info.na mobi.na mx.na name.na or.na org.na pro.na school.na tv.na us.na ws.na asso.nc nom.nc arts.nf
com.nf firm.nf info.nf net.nf other.nf per.nf rec.nf store.nf web.nf com.ng edu.ng gov.ng i.ng mil.ng mobi.ng name.ng
net.ng org.ng sch.ng ac.ni biz.ni co.ni com.ni edu.ni gob.ni in.ni info.ni int.ni mil.ni net.ni nom.ni org.ni web.ni
aa.no gs.aa.no aarborte.no aejrie.no afjord.no agdenes.no ah.no gs.ah.no nes.akershus.no aknoluokta.no akrehamn.no
al.no alaheadju.no alesund.no algard.no alstahaug.no alta.no alvdal.no amli.no amot.no andasuolo.no andebu.no andoy.no
andøy.no ardal.no aremark.no arendal.no arna.no aseral.no asker.no askim.no askoy.no askvoll.no askøy.no asnes.no
audnedaln.no aukra.no aure.no aurland.no aurskog-holand.no aurskog-høland.no austevoll.no austrheim.no averoy.no
averøy.no badaddja.no bahcavuotna.no bahccavuotna.no baidar.no bajddar.no balat.no balestrand.no ballangen.no
balsfjord.no bamble.no bardu.no barum.no batsfjord.no bearalvahki.no bearalváhki.no beardu.no beiarn.no berg.no
bergen.no berlevag.no berlevåg.no bievat.no bievát.no bindal.no birkenes.no bjarkoy.no bjarkøy.no bjerkreim.no
bjugn.no bodo.no bodø.no bokn.no bomlo.no bremanger.no bronnoy.no bronnoysund.no brumunddal.no bryne.no brønnøy.no
brønnøysund.no bu.no gs.bu.no budejju.no nes.buskerud.no bygland.no bykle.no báhcavuotna.no báhccavuotna.no báidár.no
bájddar.no bálát.no bådåddjå.no båtsfjord.no bærum.no bømlo.no cahcesuolo.no davvenjarga.no davvenjárga.no
davvesiida.no deatnu.no dep.no dielddanuorri.no divtasvuodna.no divttasvuotna.no donna.no dovre.no drammen.no
drangedal.no drobak.no drøbak.no dyroy.no dyrøy.no dønna.no egersund.no eid.no eidfjord.no eidsberg.no eidskog.no
eidsvoll.no eigersund.no elverum.no enebakk.no engerdal.no etne.no etnedal.no evenassi.no evenes.no evenášši.no
evje-og-hornnes.no farsund.no fauske.no fedje.no fet.no fetsund.no fhs.no finnoy.no finnøy.no fitjar.no fjaler.no
fjell.no fla.no flakstad.no flatanger.no flekkefjord.no flesberg.no flora.no floro.no florø.no flå.no fm.no gs.fm.no
folkebibl.no folldal.no forde.no forsand.no fosnes.no frana.no fredrikstad.no frei.no frogn.no froland.no frosta.no
froya.no fræna.no frøya.no fuoisku.no fuossko.no fusa.no fylkesbibl.no fyresdal.no førde.no gaivuotna.no galsa.no
gamvik.no gangaviika.no gaular.no gausdal.no giehtavuoatna.no gildeskal.no gildeskål.no giske.no gjemnes.no
gjerdrum.no gjerstad.no gjesdal.no gjovik.no gjøvik.no gloppen.no gol.no gran.no grane.no granvin.no gratangen.no
grimstad.no grong.no grue.no gulen.no guovdageaidnu.no gáivuotna.no gálsá.no gáŋgaviika.no ha.no habmer.no hadsel.no
hagebostad.no halden.no halsa.no hamar.no hamaroy.no hammarfeasta.no hammerfest.no hapmir.no haram.no hareid.no
harstad.no hasvik.no hattfjelldal.no haugesund.no os.hedmark.no valer.hedmark.no våler.hedmark.no hemne.no hemnes.no
hemsedal.no herad.no hitra.no hjartdal.no hjelmeland.no hl.no gs.hl.no hm.no gs.hm.no hobol.no hobøl.no hof.no
hokksund.no hol.no hole.no holmestrand.no holtalen.no holtålen.no honefoss.no os.hordaland.no hornindal.no horten.no
hoyanger.no hoylandet.no hurdal.no hurum.no hvaler.no hyllestad.no hábmer.no hámmárfeasta.no hápmir.no hå.no
hægebostad.no hønefoss.no høyanger.no høylandet.no ibestad.no idrett.no inderoy.no inderøy.no iveland.no ivgu.no
jan-mayen.no gs.jan-mayen.no jessheim.no jevnaker.no jolster.no jondal.no jorpeland.no jølster.no jørpeland.no
kafjord.no karasjohka.no karasjok.no karlsoy.no karmoy.no karmøy.no kautokeino.no kirkenes.no klabu.no klepp.no
klæbu.no kommune.no kongsberg.no kongsvinger.no kopervik.no kraanghke.no kragero.no kragerø.no kristiansand.no
kristiansund.no krodsherad.no krokstadelva.no kråanghke.no krødsherad.no kvafjord.no kvalsund.no kvam.no kvanangen.no
kvinesdal.no kvinnherad.no kviteseid.no kvitsoy.no kvitsøy.no kvæfjord.no kvænangen.no kárášjohka.no kåfjord.no
laakesvuemie.no lahppi.no langevag.no langevåg.no lardal.no larvik.no lavagis.no lavangen.no leangaviika.no
leaŋgaviika.no lebesby.no leikanger.no leirfjord.no leirvik.no leka.no leksvik.no lenvik.no lerdal.no lesja.no
levanger.no lier.no lierne.no lillehammer.no lillesand.no lindas.no lindesnes.no lindås.no loabat.no loabát.no
lodingen.no lom.no loppa.no lorenskog.no loten.no lund.no lunner.no luroy.no lurøy.no luster.no lyngdal.no lyngen.no
láhppi.no lærdal.no lødingen.no lørenskog.no løten.no malatvuopmi.no malselv.no malvik.no mandal.no marker.no
marnardal.no masfjorden.no masoy.no matta-varjjat.no meland.no meldal.no melhus.no meloy.no meløy.no meraker.no
meråker.no midsund.no midtre-gauldal.no mil.no mjondalen.no mjøndalen.no mo-i-rana.no moareke.no modalen.no modum.no
molde.no heroy.more-og-romsdal.no sande.more-og-romsdal.no mosjoen.no mosjøen.no moskenes.no moss.no mosvik.no
moåreke.no mr.no gs.mr.no muosat.no muosát.no museum.no málatvuopmi.no mátta-várjjat.no målselv.no måsøy.no
herøy.møre-og-romsdal.no sande.møre-og-romsdal.no naamesjevuemie.no namdalseid.no namsos.no namsskogan.no nannestad.no
naroy.no narviika.no narvik.no naustdal.no navuotna.no nedre-eiker.no nesna.no nesodden.no nesoddtangen.no nesseby.no
nesset.no nissedal.no nittedal.no nl.no gs.nl.no nord-aurdal.no nord-fron.no nord-odal.no norddal.no nordkapp.no
bo.nordland.no bø.nordland.no heroy.nordland.no herøy.nordland.no nordre-land.no nordreisa.no nore-og-uvdal.no
notodden.no notteroy.no nt.no gs.nt.no návuotna.no nååmesjevuemie.no nærøy.no nøtterøy.no odda.no of.no gs.of.no
oksnes.no ol.no gs.ol.no omasvuotna.no oppdal.no oppegard.no oppegård.no orkanger.no orkdal.no orland.no orskog.no
orsta.no osen.no oslo.no gs.oslo.no osoyro.no osteroy.no osterøy.no valer.ostfold.no ostre-toten.no osøyro.no
overhalla.no ovre-eiker.no oyer.no oygarden.no oystre-slidre.no porsanger.no porsangu.no porsgrunn.no porsáŋgu.no
priv.no rade.no radoy.no radøy.no rahkkeravju.no raholt.no raisa.no rakkestad.no ralingen.no rana.no randaberg.no
rauma.no rendalen.no rennebu.no rennesoy.no rennesøy.no rindal.no ringebu.no ringerike.no ringsaker.no risor.no
rissa.no risør.no rl.no gs.rl.no roan.no rodoy.no rollag.no romsa.no romskog.no roros.no rost.no royken.no royrvik.no
ruovat.no rygge.no ráhkkerávju.no ráisa.no råde.no råholt.no rælingen.no rødøy.no rømskog.no røros.no røst.no
røyken.no røyrvik.no salangen.no salat.no saltdal.no samnanger.no sandefjord.no sandnes.no sandnessjoen.no
sandnessjøen.no sandoy.no sandøy.no sarpsborg.no sauda.no sauherad.no sel.no selbu.no selje.no seljord.no sf.no
gs.sf.no siellak.no sigdal.no siljan.no sirdal.no skanit.no skanland.no skaun.no skedsmo.no skedsmokorset.no ski.no
skien.no skierva.no skiervá.no skiptvet.no skjak.no skjervoy.no skjervøy.no skjåk.no skodje.no skánit.no skånland.no
slattum.no smola.no smøla.no snaase.no snasa.no snillfjord.no snoasa.no snåase.no snåsa.no sogndal.no sogne.no
sokndal.no sola.no solund.no somna.no sondre-land.no songdalen.no sor-aurdal.no sor-fron.no sor-odal.no
sor-varanger.no sorfold.no sorreisa.no sortland.no sorum.no spjelkavik.no spydeberg.no st.no gs.st.no stange.no
stat.no stathelle.no stavanger.no stavern.no steigen.no steinkjer.no stjordal.no stjordalshalsen.no stjørdal.no
stjørdalshalsen.no stokke.no stor-elvdal.no stord.no stordal.no storfjord.no strand.no stranda.no stryn.no sula.no
suldal.no sund.no sunndal.no surnadal.no svalbard.no gs.svalbard.no sveio.no svelvik.no sykkylven.no sálat.no sálát.no
søgne.no sømna.no søndre-land.no sør-aurdal.no sør-fron.no sør-odal.no sør-varanger.no sørfold.no sørreisa.no sørum.no
tana.no tananger.no bo.telemark.no bø.telemark.no time.no tingvoll.no tinn.no tjeldsund.no tjome.no tjøme.no tm.no
gs.tm.no tokke.no tolga.no tonsberg.no torsken.no tr.no gs.tr.no trana.no tranby.no tranoy.no tranøy.no troandin.no
trogstad.no tromsa.no tromso.no tromsø.no trondheim.no trysil.no træna.no trøgstad.no tvedestrand.no tydal.no
tynset.no tysfjord.no tysnes.no tysvar.no tysvær.no tønsberg.no ullensaker.no ullensvang.no ulvik.no unjarga.no
unjárga.no utsira.no va.no gs.va.no vaapste.no vadso.no vadsø.no vaga.no vagan.no vagsoy.no vaksdal.no valle.no
vang.no vanylven.no vardo.no vardø.no varggat.no varoy.no vefsn.no vega.no vegarshei.no vegårshei.no vennesla.no
verdal.no verran.no vestby.no sande.vestfold.no vestnes.no vestre-slidre.no vestre-toten.no vestvagoy.no vestvågøy.no
vevelstad.no vf.no gs.vf.no vgs.no vik.no vikna.no vindafjord.no voagat.no volda.no voss.no vossevangen.no várggát.no
vågan.no vågsøy.no vågå.no værøy.no ákŋoluokta.no álaheadju.no áltá.no åfjord.no åkrehamn.no ål.no ålesund.no
ålgård.no åmli.no åmot.no årdal.no ås.no åseral.no åsnes.no øksnes.no ørland.no ørskog.no ørsta.no våler.østfold.no
østre-toten.no øvre-eiker.no øyer.no øygarden.no øystre-slidre.no čáhcesuolo.no *.np biz.nr com.nr edu.nr gov.nr
info.nr net.nr org.nr ac.nz co.nz cri.nz geek.nz gen.nz govt.nz health.nz iwi.nz kiwi.nz maori.nz mil.nz māori.nz
net.nz org.nz parliament.nz school.nz co.om com.om edu.om gov.om med.om museum.om net.om org.om pro.om abo.pa ac.pa
com.pa edu.pa gob.pa ing.pa med.pa net.pa nom.pa org.pa sld.pa com.pe edu.pe gob.pe mil.pe net.pe nom.pe org.pe com.pf
edu.pf org.pf *.pg com.ph edu.ph gov.ph i.ph mil.ph net.ph ngo.ph org.ph biz.pk com.pk edu.pk fam.pk gob.pk gok.pk
gon.pk gop.pk gos.pk gov.pk info.pk net.pk org.pk web.pk agro.pl aid.pl atm.pl augustow.pl auto.pl babia-gora.pl
bedzin.pl beskidy.pl bialowieza.pl bialystok.pl bielawa.pl bieszczady.pl biz.pl boleslawiec.pl bydgoszcz.pl bytom.pl
cieszyn.pl com.pl czeladz.pl czest.pl dlugoleka.pl edu.pl elblag.pl elk.pl glogow.pl gmina.pl gniezno.pl gorlice.pl
gov.pl ap.gov.pl griw.gov.pl ic.gov.pl is.gov.pl kmpsp.gov.pl konsulat.gov.pl kppsp.gov.pl kwp.gov.pl kwpsp.gov.pl
mup.gov.pl mw.gov.pl oirm.gov.pl oum.gov.pl pa.gov.pl pinb.gov.pl piw.gov.pl po.gov.pl psp.gov.pl psse.gov.pl
pup.gov.pl rzgw.gov.pl sa.gov.pl sdn.gov.pl sko.gov.pl so.gov.pl sr.gov.pl starostwo.gov.pl ug.gov.pl ugim.gov.pl
um.gov.pl umig.gov.pl upow.gov.pl uppo.gov.pl us.gov.pl uw.gov.pl uzs.gov.pl wif.gov.pl wiih.gov.pl winb.gov.pl
wios.gov.pl witd.gov.pl wiw.gov.pl wsa.gov.pl wskr.gov.pl wuoz.gov.pl wzmiuw.gov.pl zp.gov.pl grajewo.pl gsm.pl
ilawa.pl info.pl jaworzno.pl jelenia-gora.pl jgora.pl kalisz.pl karpacz.pl kartuzy.pl kaszuby.pl katowice.pl
kazimierz-dolny.pl kepno.pl ketrzyn.pl klodzko.pl kobierzyce.pl kolobrzeg.pl konin.pl konskowola.pl kutno.pl lapy.pl
lebork.pl legnica.pl lezajsk.pl limanowa.pl lomza.pl lowicz.pl lubin.pl lukow.pl mail.pl malbork.pl malopolska.pl
mazowsze.pl mazury.pl media.pl miasta.pl mielec.pl mielno.pl mil.pl mragowo.pl naklo.pl net.pl nieruchomosci.pl nom.pl
nowaruda.pl nysa.pl olawa.pl olecko.pl olkusz.pl olsztyn.pl opoczno.pl opole.pl org.pl ostroda.pl ostroleka.pl
ostrowiec.pl ostrowwlkp.pl pc.pl pila.pl pisz.pl podhale.pl podlasie.pl polkowice.pl pomorskie.pl pomorze.pl powiat.pl
priv.pl prochowice.pl pruszkow.pl przeworsk.pl pulawy.pl radom.pl rawa-maz.pl realestate.pl rel.pl rybnik.pl
rzeszow.pl sanok.pl sejny.pl sex.pl shop.pl sklep.pl skoczow.pl slask.pl slupsk.pl sos.pl sosnowiec.pl stalowa-wola.pl
starachowice.pl stargard.pl suwalki.pl swidnica.pl swiebodzin.pl swinoujscie.pl szczecin.pl szczytno.pl szkola.pl
targi.pl tarnobrzeg.pl tgory.pl tm.pl tourism.pl travel.pl turek.pl turystyka.pl tychy.pl ustka.pl walbrzych.pl
warmia.pl warszawa.pl waw.pl wegrow.pl wielun.pl wlocl.pl wloclawek.pl wodzislaw.pl wolomin.pl wroclaw.pl zachpomor.pl
zagan.pl zarow.pl zgora.pl zgorzelec.pl co.pn edu.pn gov.pn net.pn org.pn ac.pr biz.pr com.pr edu.pr est.pr gov.pr
info.pr isla.pr name.pr net.pr org.pr pro.pr prof.pr aaa.pro aca.pro acct.pro avocat.pro bar.pro cpa.pro eng.pro
jur.pro law.pro med.pro recht.pro com.ps edu.ps gov.ps net.ps org.ps plo.ps sec.ps com.pt edu.pt gov.pt int.pt net.pt
nome.pt org.pt publ.pt belau.pw co.pw ed.pw go.pw ne.pw or.pw com.py coop.py edu.py gov.py mil.py net.py org.py com.qa
edu.qa gov.qa mil.qa name.qa net.qa org.qa sch.qa asso.re com.re nom.re arts.ro com.ro firm.ro info.ro nom.ro nt.ro
org.ro rec.ro store.ro tm.ro www.ro ac.rs co.rs edu.rs gov.rs in.rs org.rs ac.rw co.rw coop.rw gov.rw mil.rw net.rw
org.rw com.sa edu.sa gov.sa med.sa net.sa org.sa pub.sa sch.sa com.sb edu.sb gov.sb net.sb org.sb com.sc edu.sc gov.sc
net.sc org.sc com.sd edu.sd gov.sd info.sd med.sd net.sd org.sd tv.sd a.se ac.se b.se bd.se brand.se c.se d.se e.se
f.se fh.se fhsk.se fhv.se g.se h.se i.se k.se komforb.se kommunalforbund.se komvux.se l.se lanbib.se m.se n.se
naturbruksgymn.se o.se org.se p.se parti.se pp.se press.se r.se s.se t.se tm.se u.se w.se x.se y.se z.se com.sg edu.sg
gov.sg net.sg org.sg per.sg com.sh gov.sh mil.sh net.sh org.sh com.sl edu.sl gov.sl net.sl org.sl art.sn com.sn edu.sn
gouv.sn org.sn perso.sn univ.sn com.so edu.so gov.so me.so net.so org.so biz.ss com.ss edu.ss gov.ss me.ss net.ss
org.ss sch.ss co.st com.st consulado.st edu.st embaixada.st mil.st net.st org.st principe.st saotome.st store.st
com.sv edu.sv gob.sv org.sv red.sv gov.sx com.sy edu.sy gov.sy mil.sy net.sy org.sy ac.sz co.sz org.sz ac.th co.th
go.th in.th mi.th net.th or.th ac.tj biz.tj co.tj com.tj edu.tj go.tj gov.tj int.tj mil.tj name.tj net.tj nic.tj
org.tj test.tj web.tj gov.tl co.tm com.tm edu.tm gov.tm mil.tm net.tm nom.tm org.tm com.tn ens.tn fin.tn gov.tn ind.tn
info.tn intl.tn mincom.tn nat.tn net.tn org.tn perso.tn tourism.tn com.to edu.to gov.to mil.to net.to org.to av.tr
bbs.tr bel.tr biz.tr com.tr dr.tr edu.tr gen.tr gov.tr info.tr k12.tr kep.tr mil.tr name.tr nc.tr gov.nc.tr net.tr
org.tr pol.tr tel.tr tsk.tr tv.tr web.tr aero.tt biz.tt co.tt com.tt coop.tt edu.tt gov.tt info.tt int.tt jobs.tt
mobi.tt museum.tt name.tt net.tt org.tt pro.tt travel.tt club.tw com.tw ebiz.tw edu.tw game.tw gov.tw idv.tw mil.tw
net.tw org.tw 商業.tw 組織.tw 網路.tw ac.tz co.tz go.tz hotel.tz info.tz me.tz mil.tz mobi.tz ne.tz or.tz sc.tz tv.tz
cherkassy.ua cherkasy.ua chernigov.ua chernihiv.ua chernivtsi.ua chernovtsy.ua ck.ua cn.ua com.ua cr.ua crimea.ua
cv.ua dn.ua dnepropetrovsk.ua dnipropetrovsk.ua donetsk.ua dp.ua edu.ua gov.ua if.ua in.ua ivano-frankivsk.ua kh.ua
kharkiv.ua kharkov.ua kherson.ua khmelnitskiy.ua khmelnytskyi.ua kiev.ua kirovograd.ua km.ua kr.ua krym.ua ks.ua kv.ua
kyiv.ua lg.ua lt.ua lugansk.ua lutsk.ua lv.ua lviv.ua mk.ua mykolaiv.ua net.ua nikolaev.ua od.ua odesa.ua odessa.ua
org.ua pl.ua poltava.ua rivne.ua rovno.ua rv.ua sb.ua sebastopol.ua sevastopol.ua sm.ua sumy.ua te.ua ternopil.ua
uz.ua uzhgorod.ua vinnica.ua vinnytsia.ua vn.ua volyn.ua yalta.ua zaporizhzhe.ua zaporizhzhia.ua zhitomir.ua
zhytomyr.ua zp.ua zt.ua ac.ug co.ug com.ug go.ug ne.ug or.ug org.ug sc.ug ac.uk co.uk gov.uk ltd.uk me.uk net.uk
nhs.uk org.uk plc.uk police.uk *.sch.uk ak.us cc.ak.us k12.ak.us lib.ak.us al.us cc.al.us k12.al.us lib.al.us ar.us
cc.ar.us k12.ar.us lib.ar.us as.us cc.as.us k12.as.us lib.as.us az.us cc.az.us k12.az.us lib.az.us ca.us cc.ca.us
k12.ca.us lib.ca.us co.us cc.co.us k12.co.us lib.co.us ct.us cc.ct.us k12.ct.us lib.ct.us dc.us cc.dc.us k12.dc.us
lib.dc.us de.us cc.de.us k12.de.us dni.us fed.us fl.us cc.fl.us k12.fl.us lib.fl.us ga.us cc.ga.us k12.ga.us lib.ga.us
gu.us cc.gu.us k12.gu.us lib.gu.us hi.us cc.hi.us lib.hi.us ia.us cc.ia.us k12.ia.us lib.ia.us id.us cc.id.us
k12.id.us lib.id.us il.us cc.il.us k12.il.us lib.il.us in.us cc.in.us k12.in.us lib.in.us isa.us kids.us ks.us
cc.ks.us k12.ks.us lib.ks.us ky.us cc.ky.us k12.ky.us lib.ky.us la.us cc.la.us k12.la.us lib.la.us ma.us cc.ma.us
k12.ma.us chtr.k12.ma.us paroch.k12.ma.us pvt.k12.ma.us lib.ma.us md.us cc.md.us k12.md.us lib.md.us me.us cc.me.us
k12.me.us lib.me.us mi.us ann-arbor.mi.us cc.mi.us cog.mi.us dst.mi.us eaton.mi.us gen.mi.us k12.mi.us lib.mi.us
mus.mi.us tec.mi.us washtenaw.mi.us mn.us cc.mn.us k12.mn.us lib.mn.us mo.us cc.mo.us k12.mo.us lib.mo.us ms.us
cc.ms.us k12.ms.us lib.ms.us mt.us cc.mt.us k12.mt.us lib.mt.us nc.us cc.nc.us k12.nc.us lib.nc.us nd.us cc.nd.us
lib.nd.us ne.us cc.ne.us k12.ne.us lib.ne.us nh.us cc.nh.us k12.nh.us lib.nh.us nj.us cc.nj.us k12.nj.us lib.nj.us
nm.us cc.nm.us k12.nm.us lib.nm.us nsn.us nv.us cc.nv.us k12.nv.us lib.nv.us ny.us cc.ny.us k12.ny.us lib.ny.us oh.us
cc.oh.us k12.oh.us lib.oh.us ok.us cc.ok.us k12.ok.us lib.ok.us or.us cc.or.us k12.or.us lib.or.us pa.us cc.pa.us
k12.pa.us lib.pa.us pr.us cc.pr.us k12.pr.us lib.pr.us ri.us cc.ri.us lib.ri.us sc.us cc.sc.us k12.sc.us lib.sc.us
sd.us cc.sd.us lib.sd.us tn.us cc.tn.us k12.tn.us lib.tn.us tx.us cc.tx.us k12.tx.us lib.tx.us ut.us cc.ut.us
k12.ut.us lib.ut.us va.us cc.va.us k12.va.us lib.va.us vi.us cc.vi.us k12.vi.us lib.vi.us vt.us cc.vt.us k12.vt.us
lib.vt.us wa.us cc.wa.us k12.wa.us lib.wa.us wi.us cc.wi.us k12.wi.us lib.wi.us wv.us cc.wv.us wy.us cc.wy.us
k12.wy.us lib.wy.us com.uy edu.uy gub.uy mil.uy net.uy org.uy co.uz com.uz net.uz org.uz com.vc edu.vc gov.vc mil.vc
net.vc org.vc arts.ve bib.ve co.ve com.ve e12.ve edu.ve firm.ve gob.ve gov.ve info.ve int.ve mil.ve net.ve nom.ve
org.ve rar.ve rec.ve store.ve tec.ve web.ve co.vi com.vi k12.vi net.vi org.vi ac.vn biz.vn com.vn edu.vn gov.vn
health.vn info.vn int.vn name.vn net.vn org.vn pro.vn com.vu edu.vu net.vu org.vu com.ws edu.ws gov.ws net.ws org.ws
com.ye edu.ye gov.ye mil.ye net.ye org.ye ac.za agric.za alt.za co.za edu.za gov.za grondar.za law.za mil.za net.za
ngo.za nic.za nis.za nom.za org.za school.za tm.za web.za ac.zm biz.zm co.zm com.zm edu.zm gov.zm info.zm mil.zm
net.zm org.zm sch.zm ac.zw co.zw gov.zw mil.zw org.zw ак.срб обр.срб од.срб орг.срб пр.срб упр.срб אקדמיה.ישראל
ישוב.ישראל ממשל.ישראל צהל.ישראל ทหาร.ไทย ธุรกิจ.ไทย รัฐบาล.ไทย ศึกษา.ไทย องค์กร.ไทย เน็ต.ไทย 個人.香港 公司.香港 政府.香港 教育.香港
組織.香港 網絡.香港
""".split()
